"""The sales warehouse's dimensions: specs, load inputs and replays.

Seven type 1 dimensions (product, product name, country, return reason,
order method, retailer, warehouse) and one type 2 dimension (order lines).
Each load turns source rows into *events*, one row per business key and load
day, and hands them to ``scd1_apply`` / ``scd2_apply``, which fold any number
of days in one pass with the same result as loading the days one by one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from larder.functions.dates import strict_trimmed_date
from larder.operators.dedupe import latest_per_key
from larder.operators.joins import lookup_join, small_enough
from larder.operators.scd1 import DAY, Scd1Spec, empty_target, scd1_apply
from larder.operators.scd2 import Scd2Spec, scd2_apply
from larder.plans.validation import accepted_rows
from larder.sources.tables import read_table

# The last landing day of the delivered data; the default load date of the
# fixed code lists, which carry no landing time of their own.
DEFAULT_LOAD_DATE = dt.date(2025, 3, 31)

COUNTRY = Scd1Spec("usp_MergeDimCountryLkp", "COUNTRY_KEY", "COUNTRY_CODE", ("COUNTRY_ID", "COUNTRY_NAME"))
RETURN_REASON = Scd1Spec("usp_MergeDimReturnReasonlkp", "RETURN_REASON_KEY", "RETURN_REASON_CODE",
                         ("RETURN_REASON_DESC",))
ORDER_METHOD = Scd1Spec("usp_MergeDimOrderMethodLkp", "METHOD_KEY", "METHOD_CODE", ("METHOD_NAME",))
RETAILER = Scd1Spec("usp_MergeDimRetailerlkp", "RETAILER_KEY", "RETAILER_SITE_CODE", ("RETAILER_CONTACT_CODE",),
                    insert_only_columns=("RETAILER_NAME",))
WAREHOUSE = Scd1Spec("usp_MergeDimWarehouseLkp", "WAREHOUSE_KEY", "BRANCH_CODE",
                     ("ADDRESS", "CITY", "POSTAL_CODE", "COUNTRY_CODE"),
                     insert_only_columns=("WAREHOUSE_BRANCH_CODE",))
PRODUCT_NAME = Scd1Spec("usp_MergeDimProductNameLkp", "PRODUCT_NAME_KEY", "PRODUCT_NUMBER",
                        ("PRODUCT_NAME", "PRODUCT_DESCRIPTION"))
PRODUCT = Scd1Spec("usp_Load_DIM_PRODUCT", "PRODUCT_KEY", "PRODUCT_NUMBER",
                   ("PRODUCT_NAME", "BASE_PRODUCT_NUMBER", "PRODUCT_COLOR_CODE", "PRODUCT_SIZE_CODE",
                    "PRODUCT_BRAND_CODE", "PRODUCTION_COST", "INTRODUCTION_DATE", "DISCONTINUED_DATE"),
                   insert_source_id="INTERNAL DB", update_source_id="INTERNAL DB")

ORDER = Scd2Spec(
    job_name="sp_Load_TBL_DIM_ORDER", surrogate_key="ORDER_KEY",
    business_keys=("ORDER_DETAIL_CODE", "ORDER_NUMBER"),
    tracked=("BRANCH_CODE", "WAREHOUSE_BRANCH_CODE", "COUNTRY_CODE", "WAREHOUSE_CITY", "QUANTITY", "UNIT_COST",
             "UNIT_PRICE", "UNIT_SALE_PRICE", "ORDER_CLOSE_DATE"),
    text_tracked=("BRANCH_CODE", "WAREHOUSE_BRANCH_CODE", "COUNTRY_CODE", "WAREHOUSE_CITY"),
    pass_through=("SHIP_DATE", "ORDER_DATE"), source_id="ORDER", placed_by=("ORDER_NUMBER",))

# Output column order of each dimension.
OUTPUT_ORDER = {
    "WAREHOUSE": ("WAREHOUSE_KEY", "BRANCH_CODE", "ADDRESS", "CITY", "POSTAL_CODE", "COUNTRY_CODE",
                  "WAREHOUSE_BRANCH_CODE", "SOURCE_ID", "DATA_DATE", "UPDATE_DATE"),
    "ORDER": ("ORDER_KEY", "ORDER_DETAIL_CODE", "ORDER_NUMBER", "BRANCH_CODE", "WAREHOUSE_BRANCH_CODE",
              "COUNTRY_CODE", "WAREHOUSE_CITY", "SHIP_DATE", "QUANTITY", "UNIT_COST", "UNIT_PRICE",
              "UNIT_SALE_PRICE", "ORDER_DATE", "ORDER_CLOSE_DATE", "SOURCE_ID", "DATA_DATE", "UPDATE_DATE",
              "BEGIN_EFFECTIVE_DATE", "END_EFFECTIVE_DATE", "VERSION_NUM", "CHANGE_INFO"),
}

TYPES = {
    "COUNTRY_CODE": "int", "COUNTRY_ID": "string", "COUNTRY_NAME": "string",
    "RETURN_REASON_CODE": "int", "RETURN_REASON_DESC": "string",
    "METHOD_CODE": "int", "METHOD_NAME": "string",
    "RETAILER_SITE_CODE": "bigint", "RETAILER_NAME": "string", "RETAILER_CONTACT_CODE": "bigint",
    "BRANCH_CODE": "bigint", "ADDRESS": "string", "CITY": "string", "POSTAL_CODE": "string",
    "WAREHOUSE_BRANCH_CODE": "bigint",
    "PRODUCT_NUMBER": "bigint", "PRODUCT_NAME": "string", "PRODUCT_DESCRIPTION": "string",
    "BASE_PRODUCT_NUMBER": "bigint", "PRODUCT_COLOR_CODE": "int", "PRODUCT_SIZE_CODE": "int",
    "PRODUCT_BRAND_CODE": "int", "PRODUCTION_COST": "decimal(19,2)", "INTRODUCTION_DATE": "date",
    "DISCONTINUED_DATE": "date",
}


def ordered(dim: DataFrame, name: str, spec_columns) -> DataFrame:
    """``dim`` with its columns in their published order; columns that are not part of the dimension stay last."""
    columns = OUTPUT_ORDER.get(name, spec_columns)
    return dim.select(*columns, *[c for c in dim.columns if c not in columns])


# --- events ----------------------------------------------------------------


def daily_events(df: DataFrame, key: str) -> DataFrame:
    """One row per key and landing day: the last landed row of that day.

    Exact repeats collapse; ties of differing rows go to the greatest values.
    """
    with_day = df.withColumn(DAY, F.to_date("data_date"))
    return latest_per_key(with_day, [key, DAY])


def code_list_events(df: DataFrame, renames: dict[str, str], load_date: dt.date) -> DataFrame:
    """A fixed code list loaded whole on one day."""
    return df.select(*[F.col(src).alias(dst) for src, dst in renames.items()],
                     F.lit(load_date).cast("date").alias(DAY))


def file_events(df: DataFrame, key: str, renames: dict[str, str]) -> DataFrame:
    ev = daily_events(df, key)
    return ev.select(*[F.col(src).alias(dst) for src, dst in renames.items()], DAY)


def country_events(spark, folder, load_date=DEFAULT_LOAD_DATE):
    return code_list_events(read_table(spark, folder, "country"),
                            {"country_code": "COUNTRY_CODE", "country_id": "COUNTRY_ID",
                             "country_name": "COUNTRY_NAME"}, load_date)


def return_reason_events(spark, folder, load_date=DEFAULT_LOAD_DATE):
    return code_list_events(read_table(spark, folder, "return_reason"),
                            {"return_reason_code": "RETURN_REASON_CODE",
                             "reason_description_en": "RETURN_REASON_DESC"}, load_date)


def order_method_events(spark, folder, load_date=DEFAULT_LOAD_DATE):
    return code_list_events(read_table(spark, folder, "order_method"),
                            {"order_method_code": "METHOD_CODE", "order_method_en": "METHOD_NAME"}, load_date)


def retailer_events(spark, folder):
    return file_events(read_table(spark, folder, "retailer"), "retailer_site_code",
                       {"retailer_site_code": "RETAILER_SITE_CODE", "retailer_name": "RETAILER_NAME",
                        "retailer_contact_code": "RETAILER_CONTACT_CODE"})


def warehouse_events(spark, folder):
    return file_events(read_table(spark, folder, "warehouse"), "branch_code",
                       {"branch_code": "BRANCH_CODE", "address1": "ADDRESS", "city": "CITY",
                        "postal_zone": "POSTAL_CODE", "country_code": "COUNTRY_CODE",
                        "warehouse_branch_code": "WAREHOUSE_BRANCH_CODE"})


def product_name_events(spark, folder):
    return file_events(read_table(spark, folder, "product_name_lookup"), "product_number",
                       {"product_number": "PRODUCT_NUMBER", "product_name": "PRODUCT_NAME",
                        "product_description": "PRODUCT_DESCRIPTION"})


def product_events(spark, folder, names: DataFrame) -> DataFrame:
    """Accepted product rows per key and day, named from the product name dimension."""
    ev = daily_events(accepted_rows(spark, folder, "product"), "product_number")
    named = ev.join(names.select(F.col("PRODUCT_NUMBER").alias("product_number"), "PRODUCT_NAME"),
                    "product_number", "left")
    return named.select(
        F.col("product_number").alias("PRODUCT_NUMBER"), "PRODUCT_NAME",
        F.col("base_product_number").alias("BASE_PRODUCT_NUMBER"),
        F.col("product_color_code").alias("PRODUCT_COLOR_CODE"),
        F.col("product_size_code").alias("PRODUCT_SIZE_CODE"),
        F.col("product_brand_code").alias("PRODUCT_BRAND_CODE"),
        F.col("production_cost").alias("PRODUCTION_COST"),
        F.col("introduction_date").alias("INTRODUCTION_DATE"),
        F.col("discontinued_date").alias("DISCONTINUED_DATE"), DAY)


# Up to so many orders, their headers are picked out before anything moves.
FEW_ORDERS = 100_000


def _header_fields():
    return ["retailer_name", "retailer_site_code", "order_date", "order_close_date", "branch_code",
            "order_method_code", "source_id"]


def order_events(spark: SparkSession, folder: str, after: dt.date | None = None,
                 upto: dt.date | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Order dimension events: per line key and landing day d, the line as the source saw it on d.

    The line is the last accepted row of that key landed on d.  Its header is
    the last accepted header of the order landed before d + 1 (lines whose
    order has no header yet are left out that day); its warehouse is the last
    warehouse row of the header's branch landed before d + 1.  With ``after``
    only lines landed after that day are read, with the headers of all days and
    the latest warehouse rows as of ``after``.  ``keys`` limits the lines to some line keys.
    """
    lines = accepted_rows(spark, folder, "order_details")
    headers = accepted_rows(spark, folder, "order_header")
    wh = read_table(spark, folder, "warehouse")
    if after is not None:
        cut = F.lit(after + dt.timedelta(days=1)).cast("timestamp")
        lines = lines.where(F.col("data_date") >= cut)
        # Few lines need few headers; otherwise headers move once, and the latest is found where the lines are.
        orders = lines.select("order_number").distinct()
        if small_enough(orders, FEW_ORDERS):
            headers = headers.join(F.broadcast(orders), "order_number", "left_semi")
        wh = (latest_per_key(wh.where(F.col("data_date") < cut), ["branch_code"])
              .unionByName(wh.where(F.col("data_date") >= cut)))
    if upto is not None:
        stop = F.lit(upto + dt.timedelta(days=1)).cast("timestamp")
        lines, headers, wh = (lines.where(F.col("data_date") < stop), headers.where(F.col("data_date") < stop),
                              wh.where(F.col("data_date") < stop))
    if keys is not None:
        lines = lines.join(keys, ["order_detail_code", "order_number"], "left_semi")
        headers = headers.join(keys, "order_number", "left_semi")
    # Placed by order once, lines stay where they are for the header, the versions and their days.
    line_events = latest_per_key(lines.withColumn(DAY, F.to_date("data_date")),
                                 ["order_detail_code", "order_number", DAY], cluster_by=["order_number"])

    # As-of join to headers: both sides meet in one window per order number.
    fields = _header_fields()
    marks = line_events.select(
        "order_number", F.date_add(F.col(DAY), 1).cast("timestamp").alias("_ts"), F.lit(0).alias("_kind"),
        F.lit(None).cast(headers.select(F.struct(*fields)).schema[0].dataType).alias("_h"),
        "order_detail_code", DAY, "product_number", "quantity", "unit_cost", "unit_price", "unit_sale_price",
        "ship_date")
    heads = headers.repartition("order_number").select("order_number", F.col("data_date").alias("_ts"), F.lit(1).alias("_kind"),
                           F.struct(*fields).alias("_h"))
    both = marks.unionByName(heads, allowMissingColumns=True)
    upto_now = (Window.partitionBy("order_number").orderBy("_ts", "_kind", "_h")
                .rowsBetween(Window.unboundedPreceding, 0))
    seen = (both.withColumn("_hdr", F.last("_h", ignorenulls=True).over(upto_now))
            .where((F.col("_kind") == 0) & F.col("_hdr").isNotNull()))

    # Warehouse validity intervals per branch: [landing day, next landing day).
    wd = daily_events(wh, "branch_code")
    nxt = Window.partitionBy("branch_code").orderBy(DAY)
    intervals = wd.select(F.col("branch_code").alias("_wb"), F.col(DAY).alias("_from"),
                          F.lead(DAY).over(nxt).alias("_to"),
                          F.col("warehouse_branch_code").alias("_wbc"), F.col("country_code").alias("_country"),
                          F.col("city").alias("_city"))
    cond = ((F.col("_hdr.branch_code") == F.col("_wb")) & (F.col(DAY) >= F.col("_from"))
            & (F.col("_to").isNull() | (F.col(DAY) < F.col("_to"))))
    joined = lookup_join(seen, intervals, cond, "left")
    return joined.select(
        F.col("order_detail_code").alias("ORDER_DETAIL_CODE"), F.col("order_number").alias("ORDER_NUMBER"), DAY,
        F.col("_hdr.branch_code").cast("string").alias("BRANCH_CODE"),
        F.col("_wbc").cast("string").alias("WAREHOUSE_BRANCH_CODE"),
        F.col("_country").cast("string").alias("COUNTRY_CODE"),
        F.col("_city").alias("WAREHOUSE_CITY"),
        F.col("ship_date").alias("SHIP_DATE"), F.col("quantity").alias("QUANTITY"),
        F.col("unit_cost").alias("UNIT_COST"), F.col("unit_price").alias("UNIT_PRICE"),
        F.col("unit_sale_price").alias("UNIT_SALE_PRICE"),
        strict_trimmed_date(F.col("_hdr.order_date")).alias("ORDER_DATE"),
        F.col("_hdr.order_close_date").alias("ORDER_CLOSE_DATE"))


def landed_line_keys(spark: SparkSession, folder: str, after: dt.date, upto: dt.date) -> DataFrame:
    """Business keys of the order lines landed after ``after`` and up to ``upto``; they may repeat."""
    day = F.to_date("data_date")
    return accepted_rows(spark, folder, "order_details").where((day > F.lit(after)) & (day <= F.lit(upto))).select(
        F.col("order_detail_code").alias("ORDER_DETAIL_CODE"), F.col("order_number").alias("ORDER_NUMBER"))


def landed_per_day(rows: DataFrame) -> DataFrame:
    """``_day`` and the number of rows landed on it."""
    return rows.groupBy(F.to_date("data_date").alias(DAY)).agg(F.count("*").alias("rows"))


def order_load_days(spark: SparkSession, folder: str) -> DataFrame:
    """Landing days of accepted order lines, with their rows: the order load runs once per day."""
    return landed_per_day(accepted_rows(spark, folder, "order_details"))


def product_load_days(spark: SparkSession, folder: str) -> DataFrame:
    return landed_per_day(accepted_rows(spark, folder, "product"))


def empty_order_dim(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], (
        "ORDER_KEY bigint, ORDER_DETAIL_CODE bigint, ORDER_NUMBER bigint, BRANCH_CODE string, "
        "WAREHOUSE_BRANCH_CODE string, COUNTRY_CODE string, WAREHOUSE_CITY string, SHIP_DATE date, "
        "QUANTITY int, UNIT_COST decimal(18,2), UNIT_PRICE decimal(18,2), UNIT_SALE_PRICE decimal(18,2), "
        "ORDER_DATE date, ORDER_CLOSE_DATE date, SOURCE_ID string, DATA_DATE date, UPDATE_DATE date, "
        "BEGIN_EFFECTIVE_DATE date, END_EFFECTIVE_DATE date, VERSION_NUM int, CHANGE_INFO string")).where(F.lit(False))


def empty_scd1(spark: SparkSession, spec: Scd1Spec) -> DataFrame:
    return empty_target(spark, spec, TYPES)


# --- whole replays (no publication) ----------------------------------------------


def replay_scd1(spark: SparkSession, spec: Scd1Spec, events: DataFrame, name: str):
    dim, counts = scd1_apply(empty_scd1(spark, spec), events, spec)
    return ordered(dim, name, spec.columns), counts


def replay_order(spark: SparkSession, folder: str, upto: dt.date | None = None):
    # Nothing is active before the first load, so there are no untouched rows to split off.
    dim, counts = scd2_apply(empty_order_dim(spark), order_events(spark, folder, upto=upto), ORDER, split_untouched=False)
    return ordered(dim, "ORDER", ORDER.columns), counts
