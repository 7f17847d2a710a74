"""Validation, checks and data-quality reports over the landed sources.

Each ``*(spark, folder)`` function reads the source tables from ``folder`` and
returns a lazy DataFrame.  Tagging is a narrow projection, so validating a
table is a single scan; reports add one aggregation each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Observation, Window, functions as F

from larder.functions.dates import month_start, strict_trimmed_date
from larder.operators import quality
from larder.operators.dedupe import latest_per_key, surplus_repeats
from larder.plans.catalogue import LOOKUP_TABLES, VALIDATED_TABLES, rules_for
from larder.sources.tables import read_table


def tagged_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A source table with ``reject_reason`` from the catalogue."""
    return quality.tag_rows(read_table(spark, folder, table), rules_for(table))


def accepted_rows(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Rows of a source table that pass its rules."""
    return quality.accepted(read_table(spark, folder, table), rules_for(table))


def validate_order_header(spark: SparkSession, folder: str) -> DataFrame:
    return tagged_table(spark, folder, "order_header")


def validate_order_details(spark: SparkSession, folder: str) -> DataFrame:
    return tagged_table(spark, folder, "order_details")


def validate_product(spark: SparkSession, folder: str) -> DataFrame:
    return tagged_table(spark, folder, "product")


def validate_returned_item(spark: SparkSession, folder: str) -> DataFrame:
    return tagged_table(spark, folder, "returned_item")


def validate_inventory_levels(spark: SparkSession, folder: str) -> DataFrame:
    return tagged_table(spark, folder, "inventory_levels")


# Reasons of the last failing order line rule, written as one CASE whose
# branches run from the last rule to the first.
ORDER_DETAILS_REASONS_SQL = """
SELECT *, CASE
  WHEN unit_sale_price IS NULL OR unit_sale_price <= 0 THEN 'UNIT_SALE_PRICE is NULL/<=0'
  WHEN unit_price IS NULL OR unit_price <= 0 THEN 'UNIT_PRICE is NULL/<=0'
  WHEN unit_cost IS NULL OR unit_cost <= 0 THEN 'UNIT_COST is NULL/<=0'
  WHEN quantity IS NULL OR quantity <= 0 THEN 'QUANTITY is NULL/<=0'
  WHEN order_number IS NULL THEN 'FK ORDER_NUMBER is NULL'
  WHEN order_detail_code IS NULL THEN 'PK ORDER_DETAIL_CODE is NULL'
END AS reject_reason
FROM order_details
"""

ORDER_HEADER_REASONS_SQL = """
SELECT *, CASE
  WHEN order_date IS NULL THEN 'DATE ORDER_DATE invalid/NULL'
  WHEN retailer_name IS NULL THEN 'RETAILER_NAME is NULL'
  WHEN order_number IS NULL THEN 'PK ORDER_NUMBER is NULL'
END AS reject_reason
FROM order_header
"""

PRODUCT_REASONS_SQL = """
SELECT *, CASE
  WHEN discontinued_date IS NULL THEN 'DATE DISCONTINUED_DATE invalid/NULL'
  WHEN introduction_date IS NULL THEN 'DATE INTRODUCTION_DATE invalid/NULL'
  WHEN product_number IS NULL THEN 'PK PRODUCT_NUMBER is NULL'
END AS reject_reason
FROM product
"""

RETURNED_ITEM_REASONS_SQL = """
SELECT *, CASE
  WHEN order_detail_code IS NULL THEN 'FK ORDER_DETAIL_CODE is NULL'
  WHEN return_code IS NULL THEN 'PK RETURN_CODE is NULL'
END AS reject_reason
FROM returned_item
"""

INVENTORY_LEVELS_REASONS_SQL = """
SELECT *, CASE
  WHEN inventory_year IS NULL THEN 'INVENTORY_YEAR is NULL'
  WHEN product_number IS NULL THEN 'FK PRODUCT_NUMBER is NULL'
END AS reject_reason
FROM inventory_levels
"""


# --- single checks -------------------------------------------------------


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Order header rows flagged good when the retailer name is present."""
    df = read_table(spark, folder, "order_header")
    return df.select("order_number", "retailer_site_code", "retailer_name",
                     quality.not_null_flag(F.col("retailer_name")).alias("is_good"))


RETAILER_NAME_PRESENT_SQL = """
SELECT order_number, retailer_site_code, retailer_name, retailer_name IS NOT NULL AS is_good
FROM order_header
"""


def check_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines flagged good when the quantity is present and above zero."""
    df = read_table(spark, folder, "order_details")
    return df.select("order_detail_code", "order_number", "quantity",
                     quality.positive_flag(F.col("quantity")).alias("is_good"))


QUANTITY_POSITIVE_SQL = """
SELECT order_detail_code, order_number, quantity, coalesce(quantity > 0, false) AS is_good
FROM order_details
"""


def check_date_format(spark: SparkSession, folder: str) -> DataFrame:
    """Order header rows flagged valid when the order date text is a strict ISO date."""
    df = read_table(spark, folder, "order_header")
    return df.select("order_number", "order_date",
                     quality.date_format_flag(F.col("order_date")).alias("is_valid"))


ORDER_DATE_VALID_SQL = """
SELECT order_number, order_date,
       coalesce(regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL, false) AS is_valid
FROM order_header
"""


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with one good row per order detail code, the latest landed."""
    df = read_table(spark, folder, "order_details")
    return quality.check_primary_key(df, "order_detail_code")


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines flagged by whether their order exists in the order headers."""
    lines = read_table(spark, folder, "order_details")
    headers = read_table(spark, folder, "order_header")
    return quality.check_foreign_key(lines, "order_number", headers, "order_number")


LINE_HAS_ORDER_SQL = """
SELECT d.*, d.order_number IN (SELECT order_number FROM order_header WHERE order_number IS NOT NULL)
            IS TRUE AS has_parent
FROM order_details d
"""


def fk_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Returns that refer to no known order line."""
    returns = read_table(spark, folder, "returned_item")
    lines = read_table(spark, folder, "order_details")
    return quality.fk_orphans(returns, "order_detail_code", lines, "order_detail_code").select(*returns.columns)


ORPHAN_RETURNS_SQL = """
SELECT r.* FROM returned_item r
WHERE r.order_detail_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_details d WHERE d.order_detail_code = r.order_detail_code)
"""


def fk_inner_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each return with every order line row it refers to."""
    returns = read_table(spark, folder, "returned_item")
    lines = read_table(spark, folder, "order_details").select(
        F.col("order_detail_code").alias("_odc"), "order_number", "product_number", "quantity",
        "unit_sale_price", F.col("data_date").alias("line_data_date"))
    joined = quality.fk_inner_join(returns, "order_detail_code", lines, "_odc")
    return joined.select("return_code", "order_detail_code", "return_reason_code", "return_date",
                         "return_quantity", "order_number", "product_number", "quantity",
                         "unit_sale_price", "line_data_date")


RETURN_WITH_LINE_SQL = """
SELECT r.return_code, r.order_detail_code, r.return_reason_code, r.return_date, r.return_quantity,
       d.order_number, d.product_number, d.quantity, d.unit_sale_price, d.data_date AS line_data_date
FROM returned_item r JOIN order_details d ON r.order_detail_code = d.order_detail_code
"""


def dedupe_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The latest landed product row per product number."""
    return latest_per_key(read_table(spark, folder, "product"), ["product_number"])


# The latest landed product row per product number, ties to the greatest remaining values.
LATEST_PRODUCT_ROWS_SQL = """
SELECT * FROM product WHERE product_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_number ORDER BY data_date DESC,
  base_product_number DESC NULLS LAST, product_color_code DESC NULLS LAST, product_size_code DESC NULLS LAST,
  product_brand_code DESC NULLS LAST, production_cost DESC NULLS LAST, introduction_date DESC NULLS LAST,
  discontinued_date DESC NULLS LAST, source_id DESC NULLS LAST) = 1
"""


def except_all(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus copies of exactly repeated order line rows."""
    return surplus_repeats(read_table(spark, folder, "order_details"))


SURPLUS_LINE_COPIES_SQL = """
SELECT * FROM order_details EXCEPT ALL SELECT DISTINCT * FROM order_details
"""


def preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` order lines by order detail code, then landing time.

    ``orderBy().limit()`` plans as a top-k: each task keeps ``n`` rows and only
    those reach the final merge.
    """
    df = read_table(spark, folder, "order_details")
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in ("order_detail_code", "data_date")]
    return (df.where(F.col("order_detail_code").isNotNull())
            .orderBy("order_detail_code", "data_date", *rest).limit(n))


FIRST_FIVE_LINES_SQL = """
SELECT * FROM order_details WHERE order_detail_code IS NOT NULL
ORDER BY order_detail_code, data_date, order_number NULLS LAST, product_number NULLS LAST, quantity NULLS LAST,
         unit_cost NULLS LAST, unit_price NULLS LAST, unit_sale_price NULLS LAST, ship_date NULLS LAST,
         source_id NULLS LAST
LIMIT 5
"""


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order header values with the first conformance failure, if any."""
    df = read_table(spark, folder, "order_header")
    order_date = strict_trimmed_date(F.col("order_date"))
    error = (F.when(F.col("order_date").isNotNull() & order_date.isNull(), F.lit("ORDER_DATE not a date"))
             .when(F.char_length("retailer_name") > 50, F.lit("RETAILER_NAME too long")))
    return df.select("order_number", "retailer_site_code", F.col("order_date").alias("order_date_text"),
                     order_date.alias("order_date"), "retailer_name", error.alias("conform_error"))


CONFORMED_ORDER_HEADER_SQL = """
SELECT order_number, retailer_site_code, order_date AS order_date_text,
       CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(trim(order_date), '%Y-%m-%d')::DATE END AS order_date,
       retailer_name,
       CASE WHEN order_date IS NOT NULL AND NOT coalesce(
                 regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND try_strptime(trim(order_date), '%Y-%m-%d') IS NOT NULL, false)
              THEN 'ORDER_DATE not a date'
            WHEN length(retailer_name) > 50 THEN 'RETAILER_NAME too long' END AS conform_error
FROM order_header
"""


# --- multi-table reports -------------------------------------------------


def _outcomes(spark: SparkSession, folder: str, table: str, *groups) -> DataFrame:
    tagged = tagged_table(spark, folder, table)
    return (quality.outcome_counts(tagged, groups)
            .withColumn("table_name", F.lit(table.upper())))


def validation_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per validated table and outcome (accepted or the reject reason)."""
    parts = [_outcomes(spark, folder, t) for t in VALIDATED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "outcome", "row_count")


VALIDATION_OUTCOMES_SQL = """
WITH tagged AS (
  SELECT 'ORDER_HEADER' AS table_name, CASE
      WHEN order_date IS NULL THEN 'DATE ORDER_DATE invalid/NULL'
      WHEN retailer_name IS NULL THEN 'RETAILER_NAME is NULL'
      WHEN order_number IS NULL THEN 'PK ORDER_NUMBER is NULL' END AS r FROM order_header
  UNION ALL
  SELECT 'ORDER_DETAILS', CASE
      WHEN unit_sale_price IS NULL OR unit_sale_price <= 0 THEN 'UNIT_SALE_PRICE is NULL/<=0'
      WHEN unit_price IS NULL OR unit_price <= 0 THEN 'UNIT_PRICE is NULL/<=0'
      WHEN unit_cost IS NULL OR unit_cost <= 0 THEN 'UNIT_COST is NULL/<=0'
      WHEN quantity IS NULL OR quantity <= 0 THEN 'QUANTITY is NULL/<=0'
      WHEN order_number IS NULL THEN 'FK ORDER_NUMBER is NULL'
      WHEN order_detail_code IS NULL THEN 'PK ORDER_DETAIL_CODE is NULL' END FROM order_details
  UNION ALL
  SELECT 'PRODUCT', CASE
      WHEN discontinued_date IS NULL THEN 'DATE DISCONTINUED_DATE invalid/NULL'
      WHEN introduction_date IS NULL THEN 'DATE INTRODUCTION_DATE invalid/NULL'
      WHEN product_number IS NULL THEN 'PK PRODUCT_NUMBER is NULL' END FROM product
  UNION ALL
  SELECT 'RETURNED_ITEM', CASE
      WHEN order_detail_code IS NULL THEN 'FK ORDER_DETAIL_CODE is NULL'
      WHEN return_code IS NULL THEN 'PK RETURN_CODE is NULL' END FROM returned_item
  UNION ALL
  SELECT 'INVENTORY_LEVELS', CASE
      WHEN inventory_year IS NULL THEN 'INVENTORY_YEAR is NULL'
      WHEN product_number IS NULL THEN 'FK PRODUCT_NUMBER is NULL' END FROM inventory_levels
)
SELECT table_name, coalesce(r, 'accepted') AS outcome, count(*) AS row_count
FROM tagged GROUP BY ALL
"""


def data_quality_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Validation outcomes per table and landing month, with each outcome's share."""
    parts = [_outcomes(spark, folder, t, month_start(F.to_date("data_date")).alias("landing_month"))
             for t in VALIDATED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("table_name", "landing_month")
    return out.select("table_name", "landing_month", "outcome", "row_count",
                      (F.col("row_count") / F.sum("row_count").over(w)).alias("share"))


def validate_and_stage(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Validate the extracted tables, stage accepted rows and set rejects aside.

    Accepted rows go to ``<out_root>/staging/<TABLE>`` as Parquet without the
    reason column; rejected rows to ``<out_root>/rejected/<TABLE>`` as CSV with
    a header; lookup tables are staged whole.  Each output replaces the
    previous one.  Counts are gathered with observations while writing, so
    the sources are scanned once per output and never counted separately.
    Returns one row per table and outcome.
    """
    rows = []
    for table in VALIDATED_TABLES:
        name = table.upper()
        tagged = tagged_table(spark, folder, table)
        good, bad = quality.split_tagged(tagged)
        good_obs = Observation(f"{table}_good")
        good.observe(good_obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(
            f"{out_root}/staging/{name}")
        messages = _possible_reasons(rules_for(table))
        bad_obs = Observation(f"{table}_bad")
        metrics = [F.count_if(F.col(quality.REASON) == F.lit(m)).alias(f"m{i}") for i, m in enumerate(messages)]
        bad.observe(bad_obs, F.count(F.lit(1)).alias("n"), *metrics).write.mode("overwrite").csv(
            f"{out_root}/rejected/{name}", header=True)
        n_good = good_obs.get["n"]
        if n_good:
            rows.append((name, "accepted", n_good))
        got = bad_obs.get
        for i, m in enumerate(messages):
            if got[f"m{i}"]:
                rows.append((name, m, got[f"m{i}"]))
    for table in LOOKUP_TABLES:
        name = table.upper()
        obs = Observation(f"{table}_stage")
        read_table(spark, folder, table).observe(obs, F.count(F.lit(1)).alias("n")).write.mode(
            "overwrite").parquet(f"{out_root}/staging/{name}")
        if obs.get["n"]:
            rows.append((name, "accepted", obs.get["n"]))
    return spark.createDataFrame(rows, "table_name string, outcome string, row_count bigint")


def _possible_reasons(rules) -> list[str]:
    out = []
    for kind, template in quality.RULE_MESSAGES.items():
        for c in rules.get(kind, ()):
            out.append(template.format(c=c.upper()))
    return out


def validate_and_stage_report(spark: SparkSession, folder: str) -> DataFrame:
    """``validate_and_stage`` into a fresh run folder under the checkpoint root."""
    from larder.session import run_folder
    return validate_and_stage(spark, folder, run_folder(spark, "validate_and_stage"))


# --- landing reports -------------------------------------------------------

# Business keys per source table.
BUSINESS_KEYS = {
    "order_header": ["order_number"],
    "order_details": ["order_detail_code", "order_number"],
    "product": ["product_number"],
    "returned_item": ["return_code"],
    "inventory_levels": ["product_number", "branch_code", "inventory_year", "inventory_month"],
    "retailer": ["retailer_site_code"],
    "warehouse": ["branch_code"],
    "product_name_lookup": ["product_number"],
}


def _landing_summary(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    # One aggregation to distinct rows (with multiplicity), then one to keys.
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    key_null = F.lit(False)
    for k in keys:
        key_null = key_null | F.col(k).isNull()
    rows = rows.withColumn("_key_null", key_null)
    per_key = (rows.where(~F.col("_key_null")).groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("_versions")))
    totals = rows.agg(F.sum("_n").alias("total_rows"),
                      (F.sum("_n") - F.count(F.lit(1))).alias("repeat_rows"),
                      F.coalesce(F.sum(F.when(F.col("_key_null"), F.col("_n"))), F.lit(0)).alias("null_key_rows"))
    keys_agg = per_key.agg(F.count(F.lit(1)).alias("distinct_keys"),
                           F.count_if(F.col("_versions") >= 2).alias("multi_version_keys"))
    return totals.crossJoin(keys_agg).select(F.lit(table).alias("table_name"), "total_rows", "repeat_rows",
                                             "null_key_rows", "distinct_keys", "multi_version_keys")


def duplicate_landing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows landed, exact repeats, NULL keys and multi-version keys per source table."""
    parts = [_landing_summary(read_table(spark, folder, t), t, keys) for t, keys in BUSINESS_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("total_rows").cast("bigint"), F.col("repeat_rows").cast("bigint"),
                      F.col("null_key_rows").cast("bigint"), "distinct_keys", "multi_version_keys")


# References between source tables: (child table, child column, parent table, parent column).
REFERENCES = (
    ("order_details", "order_number", "order_header", "order_number"),
    ("order_details", "product_number", "product", "product_number"),
    ("returned_item", "order_detail_code", "order_details", "order_detail_code"),
    ("returned_item", "return_reason_code", "return_reason", "return_reason_code"),
    ("inventory_levels", "product_number", "product", "product_number"),
    ("inventory_levels", "branch_code", "warehouse", "branch_code"),
    ("order_header", "retailer_site_code", "retailer", "retailer_site_code"),
    ("order_header", "branch_code", "warehouse", "branch_code"),
    ("order_header", "order_method_code", "order_method", "order_method_code"),
    ("warehouse", "country_code", "country", "country_code"),
)


def referential_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows per reference whose key is NULL, found in the parent, or missing.

    Child keys are counted first (map-side combined, so a hot key costs one
    row per task), then matched against the parent's distinct keys; adaptive
    execution broadcasts whichever side turns out small.
    """
    parts = []
    for child, ccol, parent, pcol in REFERENCES:
        counts = (read_table(spark, folder, child).groupBy(F.col(ccol).alias("_k"))
                  .agg(F.count(F.lit(1)).alias("_n")))
        keys = (read_table(spark, folder, parent).select(F.col(pcol).alias("_k"))
                .where(F.col("_k").isNotNull()).distinct().withColumn("_found", F.lit(True)))
        matched = counts.join(keys, "_k", "left")
        parts.append(matched.agg(
            F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
            F.coalesce(F.sum(F.when(F.col("_found"), F.col("_n"))), F.lit(0)).cast("bigint").alias("found_rows"),
            F.coalesce(F.sum(F.when(F.col("_k").isNotNull() & F.col("_found").isNull(), F.col("_n"))),
                       F.lit(0)).cast("bigint").alias("missing_rows"),
        ).select(F.lit(f"{child}.{ccol}").alias("child"), F.lit(f"{parent}.{pcol}").alias("parent"),
                 "null_rows", "found_rows", "missing_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


VALIDATE_AND_STAGE_COUNTS_SQL = VALIDATION_OUTCOMES_SQL + """
UNION ALL SELECT 'RETAILER', 'accepted', count(*) FROM retailer HAVING count(*) > 0
UNION ALL SELECT 'WAREHOUSE', 'accepted', count(*) FROM warehouse HAVING count(*) > 0
UNION ALL SELECT 'PRODUCT_NAME_LOOKUP', 'accepted', count(*) FROM product_name_lookup HAVING count(*) > 0
UNION ALL SELECT 'COUNTRY', 'accepted', count(*) FROM country HAVING count(*) > 0
UNION ALL SELECT 'ORDER_METHOD', 'accepted', count(*) FROM order_method HAVING count(*) > 0
UNION ALL SELECT 'RETURN_REASON', 'accepted', count(*) FROM return_reason HAVING count(*) > 0
"""

QUALITY_BY_MONTH_SQL = """
WITH tagged AS (
  SELECT 'ORDER_HEADER' AS table_name, data_date, CASE
      WHEN order_date IS NULL THEN 'DATE ORDER_DATE invalid/NULL'
      WHEN retailer_name IS NULL THEN 'RETAILER_NAME is NULL'
      WHEN order_number IS NULL THEN 'PK ORDER_NUMBER is NULL' END AS r FROM order_header
  UNION ALL
  SELECT 'ORDER_DETAILS', data_date, CASE
      WHEN unit_sale_price IS NULL OR unit_sale_price <= 0 THEN 'UNIT_SALE_PRICE is NULL/<=0'
      WHEN unit_price IS NULL OR unit_price <= 0 THEN 'UNIT_PRICE is NULL/<=0'
      WHEN unit_cost IS NULL OR unit_cost <= 0 THEN 'UNIT_COST is NULL/<=0'
      WHEN quantity IS NULL OR quantity <= 0 THEN 'QUANTITY is NULL/<=0'
      WHEN order_number IS NULL THEN 'FK ORDER_NUMBER is NULL'
      WHEN order_detail_code IS NULL THEN 'PK ORDER_DETAIL_CODE is NULL' END FROM order_details
  UNION ALL
  SELECT 'PRODUCT', data_date, CASE
      WHEN discontinued_date IS NULL THEN 'DATE DISCONTINUED_DATE invalid/NULL'
      WHEN introduction_date IS NULL THEN 'DATE INTRODUCTION_DATE invalid/NULL'
      WHEN product_number IS NULL THEN 'PK PRODUCT_NUMBER is NULL' END FROM product
  UNION ALL
  SELECT 'RETURNED_ITEM', data_date, CASE
      WHEN order_detail_code IS NULL THEN 'FK ORDER_DETAIL_CODE is NULL'
      WHEN return_code IS NULL THEN 'PK RETURN_CODE is NULL' END FROM returned_item
  UNION ALL
  SELECT 'INVENTORY_LEVELS', data_date, CASE
      WHEN inventory_year IS NULL THEN 'INVENTORY_YEAR is NULL'
      WHEN product_number IS NULL THEN 'FK PRODUCT_NUMBER is NULL' END FROM inventory_levels
), g AS (
  SELECT table_name, date_trunc('month', data_date)::DATE AS landing_month, coalesce(r, 'accepted') AS outcome,
         count(*) AS row_count FROM tagged GROUP BY ALL)
SELECT *, row_count::DOUBLE / sum(row_count) OVER (PARTITION BY table_name, landing_month) AS share FROM g
"""


def _landing_summary_sql(table: str, keys: list[str]) -> str:
    key_null = " OR ".join(f"{k} IS NULL" for k in keys)
    key_list = ", ".join(keys)
    return f"""
SELECT '{table}' AS table_name,
  (SELECT count(*) FROM {table}) AS total_rows,
  (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeat_rows,
  (SELECT count(*) FROM {table} WHERE {key_null}) AS null_key_rows,
  (SELECT count(*) FROM (SELECT DISTINCT {key_list} FROM {table} WHERE NOT ({key_null}))) AS distinct_keys,
  (SELECT count(*) FROM (SELECT {key_list} FROM (SELECT DISTINCT * FROM {table} WHERE NOT ({key_null}))
                         GROUP BY {key_list} HAVING count(*) >= 2)) AS multi_version_keys
"""


DUPLICATE_LANDING_SQL = "\nUNION ALL\n".join(_landing_summary_sql(t, k) for t, k in BUSINESS_KEYS.items())


def _reference_sql(child, ccol, parent, pcol) -> str:
    return f"""
SELECT '{child}.{ccol}' AS child, '{parent}.{pcol}' AS parent,
  count(*) FILTER (WHERE c.{ccol} IS NULL) AS null_rows,
  count(*) FILTER (WHERE c.{ccol} IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS found_rows,
  count(*) FILTER (WHERE c.{ccol} IS NOT NULL
                   AND c.{ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS missing_rows
FROM {child} c
"""


REFERENTIAL_INTEGRITY_SQL = "\nUNION ALL\n".join(_reference_sql(*ref) for ref in REFERENCES)


WORKLIST_KEYS = {"order_header": "order_number", "order_details": "order_detail_code", "product": "product_number",
                 "returned_item": "return_code"}


def _rejected_keys(spark: SparkSession, folder: str, table: str, key: str) -> DataFrame:
    """Keys of a table whose newest rejected row has no accepted row at its side or after it."""
    reason, rejected = F.col(quality.REASON), F.col(quality.REASON).isNotNull()
    # A key has few reasons, so the second step gathers a handful of rows even where NULL keys abound.
    by_reason = tagged_table(spark, folder, table).groupBy(F.col(key).cast("bigint").alias("business_key"), reason).agg(
        F.count("*").alias("rows"), F.min("data_date").alias("first"), F.max("data_date").alias("last"))
    per_key = by_reason.groupBy("business_key").agg(
        F.sum(F.when(rejected, F.col("rows"))).alias("rejected_rows"),
        F.min(F.when(rejected, F.col("first"))).alias("first_rejected"),
        F.max(F.when(rejected, F.col("last"))).alias("last_rejected"),
        F.max(F.when(~rejected, F.col("last"))).alias("last_accepted"),
        F.collect_list(F.when(rejected, F.struct("last", reason.alias("reason")))).alias("reasons"))
    newest = F.filter("reasons", lambda row: row["last"] == F.col("last_rejected"))
    return per_key.where("last_rejected is not null and (last_accepted is null or last_accepted < last_rejected)").select(
        F.lit(table.upper()).alias("table_name"), "business_key",
        F.when(F.col("last_accepted").isNull(), "missing").otherwise("outdated").alias("state"),
        F.array_min(F.transform(newest, lambda row: row["reason"])).alias("reject_reason"),
        "rejected_rows", "first_rejected", "last_rejected", "last_accepted")


def reject_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, order lines, products and returns to correct at the source: their newest data was rejected."""
    return reduce(DataFrame.unionByName, [_rejected_keys(spark, folder, *table) for table in WORKLIST_KEYS.items()])


REJECT_WORKLIST_SQL = """
WITH t AS (
  SELECT 'ORDER_HEADER' AS table_name, order_number AS business_key, data_date, CASE
      WHEN order_date IS NULL THEN 'DATE ORDER_DATE invalid/NULL'
      WHEN retailer_name IS NULL THEN 'RETAILER_NAME is NULL'
      WHEN order_number IS NULL THEN 'PK ORDER_NUMBER is NULL' END AS r FROM order_header
  UNION ALL
  SELECT 'ORDER_DETAILS', order_detail_code, data_date, CASE
      WHEN unit_sale_price IS NULL OR unit_sale_price <= 0 THEN 'UNIT_SALE_PRICE is NULL/<=0'
      WHEN unit_price IS NULL OR unit_price <= 0 THEN 'UNIT_PRICE is NULL/<=0'
      WHEN unit_cost IS NULL OR unit_cost <= 0 THEN 'UNIT_COST is NULL/<=0'
      WHEN quantity IS NULL OR quantity <= 0 THEN 'QUANTITY is NULL/<=0'
      WHEN order_number IS NULL THEN 'FK ORDER_NUMBER is NULL'
      WHEN order_detail_code IS NULL THEN 'PK ORDER_DETAIL_CODE is NULL' END FROM order_details
  UNION ALL
  SELECT 'PRODUCT', product_number, data_date, CASE
      WHEN discontinued_date IS NULL THEN 'DATE DISCONTINUED_DATE invalid/NULL'
      WHEN introduction_date IS NULL THEN 'DATE INTRODUCTION_DATE invalid/NULL'
      WHEN product_number IS NULL THEN 'PK PRODUCT_NUMBER is NULL' END FROM product
  UNION ALL
  SELECT 'RETURNED_ITEM', return_code, data_date, CASE
      WHEN order_detail_code IS NULL THEN 'FK ORDER_DETAIL_CODE is NULL'
      WHEN return_code IS NULL THEN 'PK RETURN_CODE is NULL' END FROM returned_item),
g AS (SELECT *, max(data_date) FILTER (r IS NOT NULL) OVER k AS last_rejected,
             max(data_date) FILTER (r IS NULL) OVER k AS last_accepted
      FROM t WINDOW k AS (PARTITION BY table_name, business_key))
SELECT table_name, business_key, CASE WHEN last_accepted IS NULL THEN 'missing' ELSE 'outdated' END AS state,
       min(r) FILTER (data_date = last_rejected) AS reject_reason, count(r) AS rejected_rows,
       min(data_date) FILTER (r IS NOT NULL) AS first_rejected, last_rejected, last_accepted
FROM g WHERE last_rejected IS NOT NULL AND (last_accepted IS NULL OR last_accepted < last_rejected)
GROUP BY table_name, business_key, last_rejected, last_accepted
"""
