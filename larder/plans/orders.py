"""The current order-line view that feeds the order dimension and the sales reports.

A line is the last landed accepted order_details row of its
(order_detail_code, order_number); it joins the last landed accepted header of
its order (inner) and the last landed warehouse row of the header's branch
(left).  Choosing the last row is an aggregation with map-side combining; the
warehouse lookup is broadcast after its size is checked, because a shuffle
join on branch code would put every line of a busy branch into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.functions.dates import strict_trimmed_date
from larder.operators.dedupe import latest_per_key
from larder.operators.joins import lookup_join
from larder.plans.validation import accepted_rows
from larder.sources.tables import read_table

ORDER_SOURCE_COLUMNS = (
    "ORDER_DETAIL_CODE", "ORDER_NUMBER", "BRANCH_CODE", "WAREHOUSE_BRANCH_CODE", "COUNTRY_CODE",
    "WAREHOUSE_CITY", "SHIP_DATE", "QUANTITY", "UNIT_COST", "UNIT_PRICE", "UNIT_SALE_PRICE",
    "ORDER_DATE", "ORDER_CLOSE_DATE",
)


def latest_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The last landed accepted row per line key, hash-partitioned by order number for the header join."""
    return latest_per_key(accepted_rows(spark, folder, "order_details"), ["order_detail_code", "order_number"],
                          cluster_by=["order_number"])


def latest_headers(spark: SparkSession, folder: str) -> DataFrame:
    return latest_per_key(accepted_rows(spark, folder, "order_header"), ["order_number"])


def latest_warehouses(spark: SparkSession, folder: str) -> DataFrame:
    return latest_per_key(read_table(spark, folder, "warehouse"), ["branch_code"])


def current_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order source columns plus the line's product and the header's retailer and method."""
    lines = latest_lines(spark, folder).select(
        "order_detail_code", "order_number", "product_number", "quantity", "unit_cost", "unit_price",
        "unit_sale_price", "ship_date")
    headers = latest_headers(spark, folder).select(
        "order_number", F.col("branch_code").alias("_branch"), "order_date", "order_close_date",
        "retailer_site_code", "order_method_code")
    wh = latest_warehouses(spark, folder).select(
        F.col("branch_code").alias("_branch"), F.col("warehouse_branch_code").alias("_wbc"),
        F.col("country_code").alias("_country"), F.col("city").alias("_city"))
    joined = lookup_join(lines.join(headers, "order_number", "inner"), wh, "_branch", "left")
    return joined.select(
        F.col("order_detail_code").alias("ORDER_DETAIL_CODE"),
        F.col("order_number").alias("ORDER_NUMBER"),
        F.col("_branch").cast("string").alias("BRANCH_CODE"),
        F.col("_wbc").cast("string").alias("WAREHOUSE_BRANCH_CODE"),
        F.col("_country").cast("string").alias("COUNTRY_CODE"),
        F.col("_city").alias("WAREHOUSE_CITY"),
        F.col("ship_date").alias("SHIP_DATE"),
        F.col("quantity").alias("QUANTITY"),
        F.col("unit_cost").alias("UNIT_COST"),
        F.col("unit_price").alias("UNIT_PRICE"),
        F.col("unit_sale_price").alias("UNIT_SALE_PRICE"),
        strict_trimmed_date(F.col("order_date")).alias("ORDER_DATE"),
        F.col("order_close_date").alias("ORDER_CLOSE_DATE"),
        F.col("product_number").alias("PRODUCT_NUMBER"),
        F.col("retailer_site_code").alias("RETAILER_SITE_CODE"),
        F.col("order_method_code").alias("ORDER_METHOD_CODE"),
    )


def order_source(spark: SparkSession, folder: str) -> DataFrame:
    """One row per current order line with its header and warehouse attributes."""
    return current_lines(spark, folder).select(*ORDER_SOURCE_COLUMNS)


# Last landed accepted rows, ties broken by the remaining columns in
# descending order, as the Spark plan does.
CURRENT_LINES_SQL = """
WITH d AS (
  SELECT * FROM order_details
  WHERE order_detail_code IS NOT NULL AND order_number IS NOT NULL
    AND quantity > 0 AND unit_cost > 0 AND unit_price > 0 AND unit_sale_price > 0
  QUALIFY row_number() OVER (PARTITION BY order_detail_code, order_number
      ORDER BY data_date DESC, product_number DESC NULLS LAST, quantity DESC NULLS LAST,
               unit_cost DESC NULLS LAST, unit_price DESC NULLS LAST, unit_sale_price DESC NULLS LAST,
               ship_date DESC NULLS LAST, source_id DESC NULLS LAST) = 1
), h AS (
  SELECT * FROM order_header
  WHERE order_number IS NOT NULL AND retailer_name IS NOT NULL AND order_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_number
      ORDER BY data_date DESC, retailer_name DESC NULLS LAST, retailer_site_code DESC NULLS LAST,
               order_date DESC NULLS LAST, order_close_date DESC NULLS LAST, branch_code DESC NULLS LAST,
               order_method_code DESC NULLS LAST, source_id DESC NULLS LAST) = 1
), w AS (
  SELECT * FROM warehouse
  QUALIFY row_number() OVER (PARTITION BY branch_code
      ORDER BY data_date DESC, address1 DESC NULLS LAST, city DESC NULLS LAST, postal_zone DESC NULLS LAST,
               country_code DESC NULLS LAST, warehouse_branch_code DESC NULLS LAST,
               source_id DESC NULLS LAST) = 1
)
SELECT d.order_detail_code AS ORDER_DETAIL_CODE, d.order_number AS ORDER_NUMBER,
       CAST(h.branch_code AS VARCHAR) AS BRANCH_CODE,
       CAST(w.warehouse_branch_code AS VARCHAR) AS WAREHOUSE_BRANCH_CODE,
       CAST(w.country_code AS VARCHAR) AS COUNTRY_CODE, w.city AS WAREHOUSE_CITY,
       d.ship_date AS SHIP_DATE, d.quantity AS QUANTITY, d.unit_cost AS UNIT_COST,
       d.unit_price AS UNIT_PRICE, d.unit_sale_price AS UNIT_SALE_PRICE,
       CASE WHEN regexp_full_match(trim(h.order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(trim(h.order_date), '%Y-%m-%d')::DATE END AS ORDER_DATE,
       h.order_close_date AS ORDER_CLOSE_DATE,
       d.product_number AS PRODUCT_NUMBER, h.retailer_site_code AS RETAILER_SITE_CODE,
       h.order_method_code AS ORDER_METHOD_CODE
FROM d JOIN h ON d.order_number = h.order_number
LEFT JOIN w ON h.branch_code = w.branch_code
"""

ORDER_SOURCE_SQL = f"""
SELECT ORDER_DETAIL_CODE, ORDER_NUMBER, BRANCH_CODE, WAREHOUSE_BRANCH_CODE, COUNTRY_CODE, WAREHOUSE_CITY,
       SHIP_DATE, QUANTITY, UNIT_COST, UNIT_PRICE, UNIT_SALE_PRICE, ORDER_DATE, ORDER_CLOSE_DATE
FROM ({CURRENT_LINES_SQL})
"""
