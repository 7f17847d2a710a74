"""Warehouse jobs over a folder of landed sources.

Each function takes ``(spark, folder)``, runs its loads into a fresh run
folder under the checkpoint root where it publishes anything, and returns a
DataFrame.  Replays that publish nothing stay lazy, but for the order
dimension's, which stores its versions there before they are numbered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from larder.operators.joins import lookup_join
from larder.operators.scd2 import BackdatedLoadError, current_rows, rows_as_of
from larder.plans import dimensions as dims
from larder.plans.loads import (LOOKUP_LOADS, Warehouse, lookup_events, run_all_lookups, run_daily,
                                run_order_load, run_product_load)
from larder.plans.orders import current_lines
from larder.plans.validation import validate_and_stage
from larder.session import run_folder
from larder.sinks import audit
from larder.sinks.publish import CHANGED_ON, CHANGES, count_current, read_changes, read_current, read_ledger


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(run_folder(spark, name))


# --- lookup dimensions, replayed ---------------------------------------------------


def _replay_lookup(spark, folder, name, load_date=dims.DEFAULT_LOAD_DATE) -> DataFrame:
    spec = {n: s for n, s, _ in LOOKUP_LOADS}[name]
    dim, _ = dims.replay_scd1(spark, spec, lookup_events(spark, folder, name, load_date), name)
    return dim


def load_dim_country(spark: SparkSession, folder: str) -> DataFrame:
    """The country dimension after loading the country code list once."""
    return _replay_lookup(spark, folder, "COUNTRY")


def load_dim_return_reason(spark: SparkSession, folder: str) -> DataFrame:
    return _replay_lookup(spark, folder, "RETURN_REASON")


def load_dim_order_method(spark: SparkSession, folder: str) -> DataFrame:
    return _replay_lookup(spark, folder, "ORDER_METHOD")


def load_dim_retailer(spark: SparkSession, folder: str) -> DataFrame:
    """The retailer dimension after replaying every retailer file delivery."""
    return _replay_lookup(spark, folder, "RETAILER")


def load_dim_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return _replay_lookup(spark, folder, "WAREHOUSE")


def load_dim_product_name(spark: SparkSession, folder: str) -> DataFrame:
    return _replay_lookup(spark, folder, "PRODUCT_NAME")


def product_dimension(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Replay of the product loads (lazy): (dimension, per-day counts)."""
    names = load_dim_product_name(spark, folder)
    return dims.replay_scd1(spark, dims.PRODUCT, dims.product_events(spark, folder, names), "PRODUCT")


# --- published loads ---------------------------------------------------------------


def load_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Replay validated product extracts into a published, audited product dimension."""
    wh = _warehouse(spark, "load_dim_product")
    run_all_lookups_only(spark, wh, folder, ("PRODUCT_NAME",))
    run_product_load(spark, wh, folder)
    return read_current(spark, wh.dim("PRODUCT"))


def run_all_lookups_only(spark, wh, folder, names):
    from larder.plans.loads import run_scd1_load
    for name, spec, _ in LOOKUP_LOADS:
        if name in names:
            run_scd1_load(spark, wh, spec, name, lookup_events(spark, folder, name))


def product_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Inserted and updated product rows per load day of the product replay."""
    _, counts = product_dimension(spark, folder)
    return counts.select(F.lit(dims.PRODUCT.job_name).alias("JOB_NAME"), F.col("_day").alias("LOAD_DATE"),
                         F.col("ROWS_INSERTED").cast("bigint"), F.col("ROWS_UPDATED").cast("bigint"),
                         F.lit("SUCCESS").alias("STATUS"))


def load_all_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Run the six lookup loads, each published and audited on its own."""
    wh = _warehouse(spark, "load_all_lookups")
    rows = run_all_lookups(spark, wh, folder)
    return spark.createDataFrame(
        rows, "job_name string, status string, rows_inserted bigint, rows_updated bigint, final_rows bigint")


def order_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Replay of every order load day."""
    dim, _ = dims.replay_order(spark, folder)
    return dim


def load_dim_order(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landing day of order lines into a published, audited order dimension."""
    wh = _warehouse(spark, "load_dim_order")
    run_order_load(spark, wh, folder, batch="all")
    return read_current(spark, wh.dim("ORDER"))


def order_states(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Size and value of the published order dimension as it stood after every load day.

    Each stored change replaces the row's state before it, so one pass over the
    changes gives what every version adds up to.
    """
    root = wh.dim("ORDER")
    active = F.col("END_EFFECTIVE_DATE").isNull()
    value = (F.col("QUANTITY") * F.col("UNIT_SALE_PRICE")).cast("decimal(38,2)")
    measures = {"total_rows": F.lit(1), "active_rows": active.cast("long"),
                "shipped_rows": (active & F.col("SHIP_DATE").isNotNull()).cast("long"),
                "active_value": F.when(active, value).otherwise(0).cast("decimal(38,2)")}
    before = Window.partitionBy("ORDER_KEY").orderBy(CHANGED_ON)
    moved = read_changes(spark, root).select("ORDER_KEY", CHANGED_ON, *[m.alias(name) for name, m in measures.items()]).select(
        F.col(CHANGED_ON).alias("LOAD_DATE"), *[(F.col(m) - F.lag(m, 1, 0).over(before)).alias(m) for m in measures])
    daily = moved.groupBy("LOAD_DATE").agg(*[F.sum(m).alias(m) for m in measures])
    days = read_ledger(spark, root).where(F.col("kind") == CHANGES).select(
        F.col("last_day").alias("LOAD_DATE"), (F.col("rows_added") + F.col("rows_updated")).alias("changed_rows"))
    until = Window.orderBy("LOAD_DATE").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    types = {"active_value": "decimal(38,2)"}
    return days.join(daily, "LOAD_DATE", "left").select("LOAD_DATE", *[
        F.coalesce(F.sum(m).over(until), F.lit(0)).cast(types.get(m, "long")).alias(m) for m in measures], "changed_rows")


def order_dimension_by_load_day(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every load day of the order dimension, then report what each day's version holds."""
    wh = _warehouse(spark, "order_dimension_by_load_day")
    run_order_load(spark, wh, folder)
    return order_states(spark, wh)


def order_dim_as_of(spark: SparkSession, folder: str, day: str = "2024-06-30") -> DataFrame:
    """Each order line's version valid on ``day``."""
    return rows_as_of(order_dimension(spark, folder), day).select(
        "ORDER_KEY", "ORDER_DETAIL_CODE", "ORDER_NUMBER", "QUANTITY", "UNIT_SALE_PRICE", "ORDER_CLOSE_DATE",
        "VERSION_NUM")


def order_version_stats(spark: SparkSession, folder: str) -> DataFrame:
    """How many order lines have one, two, three or more versions."""
    per_key = order_dimension(spark, folder).groupBy("ORDER_DETAIL_CODE", "ORDER_NUMBER").agg(
        F.count(F.lit(1)).alias("n"), F.count("END_EFFECTIVE_DATE").alias("closed"))
    return per_key.groupBy(F.col("n").cast("int").alias("version_count")).agg(
        F.count(F.lit(1)).alias("line_keys"), F.sum("closed").cast("bigint").alias("closed_rows"))


INCREMENTAL_COLUMNS = ("ORDER_KEY", "ORDER_DETAIL_CODE", "ORDER_NUMBER", "QUANTITY", "UNIT_SALE_PRICE",
                       "ORDER_CLOSE_DATE", "BEGIN_EFFECTIVE_DATE", "END_EFFECTIVE_DATE", "VERSION_NUM",
                       "CHANGE_INFO")


def incremental_order_load(spark: SparkSession, folder: str, watermark: str = "2024-06-30") -> DataFrame:
    """Load up to the watermark, then bring the dimension up to date from the days after it."""
    wh = _warehouse(spark, "incremental_order_load")
    w = dt.date.fromisoformat(watermark)
    run_order_load(spark, wh, folder, batch="all", upto=w)
    run_order_load(spark, wh, folder)
    return read_current(spark, wh.dim("ORDER")).select(*INCREMENTAL_COLUMNS)


class _Stop(RuntimeError):
    """Raised to simulate a run stopped part-way."""


def daily_load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the order load mid-run twice, restart it each time, and return the final dimension."""
    wh = _warehouse(spark, "daily_load_restart")

    def stop_before_commit(version):
        if version == 2:
            raise _Stop("stopped after writing version 2, before its commit")

    for hook in (stop_before_commit, None):
        try:
            run_order_load(spark, wh, folder, batch="year", before_commit=hook)
        except _Stop:
            pass
    return read_current(spark, wh.dim("ORDER"))


def audit_failure(spark: SparkSession, folder: str, backdated: str = "2023-01-01") -> DataFrame:
    """Refuse a backdated order load and return the FAILED audit row it leaves."""
    wh = _warehouse(spark, "audit_failure")
    run_order_load(spark, wh, folder, batch="all")
    day = dt.date.fromisoformat(backdated)
    try:
        run_order_load(spark, wh, folder, days=[day])
    except BackdatedLoadError:
        pass
    else:
        raise AssertionError("a backdated load was applied")
    return (audit.read_audit(spark, wh.audit)
            .where((F.col("STATUS") == "FAILED") & (F.col("LOAD_DATE") == F.lit(day)))
            .select("JOB_NAME", "LOAD_DATE", "ROWS_INSERTED", "ROWS_UPDATED", "STATUS", "ERROR_MESSAGE"))


def daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """Product then order load for every landing day, with one audit row per load."""
    wh = _warehouse(spark, "daily_load")
    run_daily(spark, wh, folder)
    daily = F.col("JOB_NAME").isin(dims.PRODUCT.job_name, dims.ORDER.job_name)
    return (audit.read_audit(spark, wh.audit).where(daily & (F.col("STATUS") == "SUCCESS"))
            .select("JOB_NAME", "LOAD_DATE", "ROWS_INSERTED", "ROWS_UPDATED", "STATUS"))


def full_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and stage, load all lookups, then the daily product and order loads.

    Input sizes come from the staging step's counts (every source row is
    staged or rejected there), so no table is scanned just to count it.  The
    step that fails ends the run, and the audit log keeps its message.
    """
    return run_all_steps(spark, _warehouse(spark, "full_daily_run"), folder)


def run_all_steps(spark: SparkSession, wh: Warehouse, folder: str) -> DataFrame:
    """The steps of ``full_daily_run`` into the warehouse ``wh``, one row for each step that ran."""
    steps, started = [], audit.now()
    try:
        counts = validate_and_stage(spark, folder, f"{wh.root}/stage")
        per_table = {r.table_name: r.n for r in counts.groupBy("table_name").agg(F.sum("row_count").alias("n"))
                     .collect()}

        def rows_of(*tables):
            return sum(per_table.get(t.upper(), 0) for t in tables)

        staged = sum(per_table.values())
        steps.append(("validate_and_stage", "SUCCESS", staged, staged))
        lookups = run_all_lookups(spark, wh, folder)
        status = "SUCCESS" if all(r[1] == "SUCCESS" for r in lookups) else "FAILED"
        steps.append(("load_all_lookups", status,
                      rows_of("country", "return_reason", "order_method", "retailer", "warehouse",
                              "product_name_lookup"),
                      sum(r[4] for r in lookups)))
        if status == "SUCCESS":
            run_daily(spark, wh, folder)
            final = sum(count_current(spark, wh.dim(n)) for n in ("PRODUCT", "ORDER"))
            steps.append(("daily_load", "SUCCESS",
                          rows_of("product", "product_name_lookup", "order_details", "order_header", "warehouse"),
                          final))
    except Exception as error:
        failed = ("validate_and_stage", "load_all_lookups", "daily_load")[len(steps)]
        steps.append((failed, "FAILED", 0, 0))
        audit.append_failure(spark, wh.audit, failed, None, started, str(error) or repr(error), pipeline="full_daily_run")
    return spark.createDataFrame(steps, "step string, status string, rows_in bigint, rows_out bigint")


# --- facts -------------------------------------------------------------------------


def sales_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per current order line with its dimensions' surrogate keys and revenue."""
    return link_sales(current_lines(spark, folder), order_dimension(spark, folder), product_dimension(spark, folder)[0],
                      load_dim_retailer(spark, folder), load_dim_warehouse(spark, folder), load_dim_order_method(spark, folder))


def link_sales(lines: DataFrame, orders: DataFrame, products: DataFrame, retailers: DataFrame, warehouses: DataFrame,
               methods: DataFrame) -> DataFrame:
    """Current lines with the surrogate keys that the given dimensions have for them."""
    # A line key has one active version.  Lines come placed by order; placed likewise, the versions meet them there.
    order_keys = current_rows(orders).select("ORDER_DETAIL_CODE", "ORDER_NUMBER", "ORDER_KEY").repartition("ORDER_NUMBER")
    same_line = Window.partitionBy("ORDER_DETAIL_CODE", "ORDER_NUMBER")
    products = products.select("PRODUCT_NUMBER", "PRODUCT_KEY")
    retailers = retailers.select("RETAILER_SITE_CODE", "RETAILER_KEY")
    warehouses = warehouses.select(F.col("BRANCH_CODE").alias("_branch"), "WAREHOUSE_KEY")
    methods = methods.select(F.col("METHOD_CODE").alias("ORDER_METHOD_CODE"), "METHOD_KEY")
    fact = lines.withColumn("_line", F.lit(True)).unionByName(order_keys, allowMissingColumns=True).withColumn(
        "ORDER_KEY", F.max("ORDER_KEY").over(same_line)).where("_line")
    # The dimension joins are on keys where one product or retailer holds a
    # tenth of all lines, so those dimensions are broadcast once their size is
    # checked.
    fact = lookup_join(fact, products, "PRODUCT_NUMBER", "left")
    fact = lookup_join(fact, retailers, "RETAILER_SITE_CODE", "left")
    fact = lookup_join(fact, warehouses, F.col("BRANCH_CODE").cast("bigint") == F.col("_branch"), "left")
    fact = lookup_join(fact, methods, "ORDER_METHOD_CODE", "left")
    return fact.select("ORDER_DETAIL_CODE", "ORDER_NUMBER", "ORDER_KEY", "PRODUCT_KEY", "RETAILER_KEY",
                       "WAREHOUSE_KEY", "METHOD_KEY", "ORDER_DATE", "QUANTITY", "UNIT_SALE_PRICE",
                       (F.col("QUANTITY") * F.col("UNIT_SALE_PRICE")).cast("decimal(29,2)").alias("REVENUE"))


def sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the sales fact table, then read it back."""
    path = f"{run_folder(spark, 'sales_fact')}/sales_fact"
    sales_fact_rows(spark, folder).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def product_dimension_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of order lines and revenue whose product reaches the product dimension with a name."""
    from larder.plans.reports import dated_lines
    per = (dated_lines(spark, folder).where(F.col("PRODUCT_NUMBER").isNotNull())
           .groupBy(F.col("PRODUCT_NUMBER"), F.year("ORDER_DATE").alias("year"))
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("REVENUE").alias("revenue")))
    product, _ = product_dimension(spark, folder)
    prod = product.select("PRODUCT_NUMBER", F.lit(True).alias("_in"),
                          F.col("PRODUCT_NAME").isNotNull().alias("_named"))
    joined = lookup_join(per, prod, "PRODUCT_NUMBER", "left")
    money = "decimal(38,2)"
    return joined.groupBy("year").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("_in"), F.col("lines"))), F.lit(0)).cast("bigint").alias("lines_in_dimension"),
        F.coalesce(F.sum(F.when(F.col("_named"), F.col("lines"))), F.lit(0)).cast("bigint").alias("lines_named"),
        F.sum("revenue").cast(money).alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("_in"), F.col("revenue"))), F.lit(0)).cast(money)
        .alias("revenue_in_dimension"))


# --- SQL statements of the lookup replays (cross-checks) ----------------------------


def _code_list_sql(table: str, key_sql: str, cols: dict, sk: str, key_name: str, load_date: str) -> str:
    values = ", ".join(f"{src} AS {dst}" for src, dst in cols.items())
    return (f"SELECT row_number() OVER (ORDER BY {key_sql}) AS {sk}, {key_sql} AS {key_name}, {values}, "
            f"'LKP_FILE' AS SOURCE_ID, DATE '{load_date}' AS DATA_DATE, DATE '{load_date}' AS UPDATE_DATE "
            f"FROM {table}")


COUNTRY_DIMENSION_SQL = _code_list_sql("country", "country_code",
                                       {"country_id": "COUNTRY_ID", "country_name": "COUNTRY_NAME"},
                                       "COUNTRY_KEY", "COUNTRY_CODE", "2025-03-31")
RETURN_REASON_DIMENSION_SQL = _code_list_sql("return_reason", "return_reason_code",
                                             {"reason_description_en": "RETURN_REASON_DESC"},
                                             "RETURN_REASON_KEY", "RETURN_REASON_CODE", "2025-03-31")
ORDER_METHOD_DIMENSION_SQL = _code_list_sql("order_method", "order_method_code",
                                            {"order_method_en": "METHOD_NAME"}, "METHOD_KEY", "METHOD_CODE",
                                            "2025-03-31")


def _replay_sql(source: str, key: str, ties: list[str], first: dict, last: dict, sk: str, key_name: str,
                insert_source: str, update_source: str | None = None) -> str:
    """Type 1 replay: values from the first or last load day of each key, keys in (first day, key) order."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ties)
    firsts = ", ".join(f"f.{src} AS {dst}" for src, dst in first.items())
    lasts = ", ".join(f"l.{src} AS {dst}" for src, dst in last.items())
    picked = ", ".join(x for x in (firsts, lasts) if x)
    source_id = (f"'{insert_source}'" if update_source is None else
                 f"CASE WHEN k.first_day = k.last_day THEN '{insert_source}' ELSE '{update_source}' END")
    return f"""
WITH ev AS (SELECT *, data_date::DATE AS day FROM ({source}) s WHERE {key} IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY {key}, data_date::DATE ORDER BY data_date DESC, {order}) = 1),
k AS (SELECT {key}, min(day) AS first_day, max(day) AS last_day FROM ev GROUP BY 1)
SELECT row_number() OVER (ORDER BY k.first_day, k.{key}) AS {sk}, k.{key} AS {key_name}, {picked},
       {source_id} AS SOURCE_ID, k.first_day AS DATA_DATE, k.last_day AS UPDATE_DATE
FROM k JOIN ev f ON f.{key} = k.{key} AND f.day = k.first_day
JOIN ev l ON l.{key} = k.{key} AND l.day = k.last_day
"""


RETAILER_DIMENSION_SQL = _replay_sql(
    "SELECT * FROM retailer", "retailer_site_code", ["retailer_name", "retailer_contact_code", "source_id"],
    {"retailer_name": "RETAILER_NAME"}, {"retailer_contact_code": "RETAILER_CONTACT_CODE"},
    "RETAILER_KEY", "RETAILER_SITE_CODE", "LKP_FILE")

WAREHOUSE_DIMENSION_SQL = _replay_sql(
    "SELECT * FROM warehouse", "branch_code",
    ["address1", "city", "postal_zone", "country_code", "warehouse_branch_code", "source_id"],
    {}, {"address1": "ADDRESS", "city": "CITY", "postal_zone": "POSTAL_CODE", "country_code": "COUNTRY_CODE"},
    "WAREHOUSE_KEY", "BRANCH_CODE", "LKP_FILE").replace(
    "'LKP_FILE' AS SOURCE_ID", "f.warehouse_branch_code AS WAREHOUSE_BRANCH_CODE, 'LKP_FILE' AS SOURCE_ID")

PRODUCT_NAME_DIMENSION_SQL = _replay_sql(
    "SELECT * FROM product_name_lookup", "product_number", ["product_name", "product_description", "source_id"],
    {}, {"product_name": "PRODUCT_NAME", "product_description": "PRODUCT_DESCRIPTION"},
    "PRODUCT_NAME_KEY", "PRODUCT_NUMBER", "LKP_FILE")

PRODUCT_DIMENSION_SQL = f"""
WITH names AS ({PRODUCT_NAME_DIMENSION_SQL}),
p AS (SELECT pr.*, n.PRODUCT_NAME AS product_name FROM product pr
      LEFT JOIN names n ON n.PRODUCT_NUMBER = pr.product_number
      WHERE pr.product_number IS NOT NULL AND pr.introduction_date IS NOT NULL
        AND pr.discontinued_date IS NOT NULL)
{_replay_sql("SELECT * FROM p", "product_number",
             ["base_product_number", "product_color_code", "product_size_code", "product_brand_code",
              "production_cost", "introduction_date", "discontinued_date", "source_id"],
             {}, {"product_name": "PRODUCT_NAME", "base_product_number": "BASE_PRODUCT_NUMBER",
                  "product_color_code": "PRODUCT_COLOR_CODE", "product_size_code": "PRODUCT_SIZE_CODE",
                  "product_brand_code": "PRODUCT_BRAND_CODE", "production_cost": "PRODUCTION_COST",
                  "introduction_date": "INTRODUCTION_DATE", "discontinued_date": "DISCONTINUED_DATE"},
             "PRODUCT_KEY", "PRODUCT_NUMBER", "INTERNAL DB", "INTERNAL DB").replace("WITH ev AS", ", ev AS")}
"""
