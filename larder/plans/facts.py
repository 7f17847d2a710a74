"""Facts beside the sales fact, and how landed rows lead to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from larder.functions.dates import month_start
from larder.operators.dedupe import latest_per_key
from larder.operators.joins import small_enough
from larder.operators.quality import REASON
from larder.plans.jobs import load_dim_return_reason, sales_fact
from larder.plans.orders import CURRENT_LINES_SQL, current_lines
from larder.plans.reports import MONEY
from larder.plans.validation import accepted_rows, tagged_table
from larder.session import run_folder

LINE_KEY = ("order_detail_code", "order_number")


def latest_returns(spark: SparkSession, folder: str) -> DataFrame:
    return latest_per_key(accepted_rows(spark, folder, "returned_item"), ["return_code"])


def line_of_code(lines: DataFrame, columns: list[str]) -> DataFrame:
    """One line per ``ORDER_DETAIL_CODE``, the one with the lowest ``ORDER_NUMBER``, with some of its columns."""
    return lines.groupBy("ORDER_DETAIL_CODE").agg(F.min_by(F.struct(*columns), "ORDER_NUMBER").alias("line")).select(
        "ORDER_DETAIL_CODE", "line.*")


def link_returns(returns: DataFrame, sales: DataFrame, reasons: DataFrame) -> DataFrame:
    """Returns with the keys of their sales line and reason, and their refund.

    Returns whose order line is unknown stay, without its keys and value.
    """
    from_line = ["ORDER_NUMBER", "ORDER_KEY", "PRODUCT_KEY", "RETAILER_KEY", "WAREHOUSE_KEY"]
    returns = returns.withColumnRenamed("order_detail_code", "ORDER_DETAIL_CODE")
    codes = returns.select("ORDER_DETAIL_CODE").distinct()
    # Few lines come back, so the others are left out before anything moves, unless the codes are many.
    returned = sales.join(F.broadcast(codes) if small_enough(codes) else codes, "ORDER_DETAIL_CODE", "left_semi")
    reasons = reasons.select(F.col("RETURN_REASON_CODE").alias("return_reason_code"), "RETURN_REASON_KEY")
    return returns.join(line_of_code(returned, [*from_line, "UNIT_SALE_PRICE"]), "ORDER_DETAIL_CODE", "left").join(
        reasons, "return_reason_code", "left").select(
        F.col("return_code").alias("RETURN_CODE"), "ORDER_DETAIL_CODE", *from_line, "RETURN_REASON_KEY",
        F.col("return_date").alias("RETURN_DATE"), F.col("return_quantity").alias("RETURN_QUANTITY"),
        (F.col("return_quantity") * F.col("UNIT_SALE_PRICE")).cast("decimal(29,2)").alias("REFUND"))


def returns_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the returns fact from the written sales fact, write it and read it back."""
    path = f"{run_folder(spark, 'returns_fact')}/returns_fact"
    link_returns(latest_returns(spark, folder), sales_fact(spark, folder), load_dim_return_reason(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def reconcile_lines_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every landed order line row, by landing month.

    Equal rows are counted together first, so a row that landed many times moves
    once; each further copy is a repeat.
    """
    tagged = tagged_table(spark, folder, "order_details")
    columns = [c for c in tagged.columns if c != REASON]
    rows = tagged.groupBy(*columns, REASON).agg(F.count("*").alias("copies"))
    # The same order among a line's rows as when the current one is chosen.
    landed = F.struct("data_date", *[c for c in columns if c not in (*LINE_KEY, "data_date")])
    accepted = rows.where(F.col(REASON).isNull()).withColumn(
        "last", landed == F.max(landed).over(Window.partitionBy(*LINE_KEY)))
    known = accepted_rows(spark, folder, "order_header").select("order_number").distinct().withColumn("known", F.lit(True))
    outcome = F.when(~F.col("last"), "superseded").when(F.col("known").isNull(), "no order").otherwise("in fact")
    settled = accepted.join(known, "order_number", "left").withColumn("outcome", outcome).unionByName(
        rows.where(F.col(REASON).isNotNull()).withColumn("outcome", F.lit("rejected")), allowMissingColumns=True)
    value = F.coalesce(F.col("quantity") * F.col("unit_sale_price"), F.lit(0)).cast(MONEY)
    per_copy = F.inline(F.array(F.struct(F.col("outcome").alias("outcome"), F.lit(1).cast("long").alias("rows")),
                                F.struct(F.lit("repeat").alias("outcome"), (F.col("copies") - 1).alias("rows"))))
    month = month_start(F.to_date("data_date")).alias("landing_month")
    return (settled.select(month, value.alias("value"), per_copy).where("rows > 0").groupBy("landing_month", "outcome")
            .agg(F.sum("rows").alias("row_count"), F.sum((F.col("value") * F.col("rows")).cast(MONEY)).cast(MONEY).alias("line_value")))


LINE_OUTCOMES_SQL = """
WITH t AS (SELECT *, row_number() OVER (PARTITION BY order_detail_code, order_number, product_number, quantity, unit_cost,
                    unit_price, unit_sale_price, ship_date, source_id, data_date) AS copy FROM order_details),
a AS (SELECT *, row_number() OVER (PARTITION BY order_detail_code, order_number ORDER BY data_date DESC,
             product_number DESC NULLS LAST, quantity DESC, unit_cost DESC, unit_price DESC, unit_sale_price DESC,
             ship_date DESC NULLS LAST, source_id DESC NULLS LAST) AS place
      FROM t WHERE copy = 1 AND order_detail_code IS NOT NULL AND order_number IS NOT NULL AND quantity > 0
        AND unit_cost > 0 AND unit_price > 0 AND unit_sale_price > 0),
h AS (SELECT DISTINCT order_number FROM order_header
      WHERE order_number IS NOT NULL AND retailer_name IS NOT NULL AND order_date IS NOT NULL),
o AS (
  SELECT data_date, quantity, unit_sale_price, 'repeat' AS outcome FROM t WHERE copy > 1
  UNION ALL
  SELECT data_date, quantity, unit_sale_price, 'rejected' FROM t WHERE copy = 1 AND NOT coalesce(
    order_detail_code IS NOT NULL AND order_number IS NOT NULL AND quantity > 0 AND unit_cost > 0 AND unit_price > 0
    AND unit_sale_price > 0, false)
  UNION ALL
  SELECT data_date, quantity, unit_sale_price, CASE WHEN place > 1 THEN 'superseded' WHEN h.order_number IS NULL
    THEN 'no order' ELSE 'in fact' END FROM a LEFT JOIN h ON h.order_number = a.order_number)
SELECT date_trunc('month', data_date)::DATE AS landing_month, outcome, count(*) AS row_count,
       sum(coalesce(quantity * unit_sale_price, 0)) AS line_value
FROM o GROUP BY 1, 2
"""


def monthly_stock_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Opening stock, movements and closing stock per product, branch and month with a stock row."""
    key = ["product_number", "branch_code", "inventory_year", "inventory_month"]
    stock = latest_per_key(accepted_rows(spark, folder, "inventory_levels"), key)
    lines = current_lines(spark, folder).where("PRODUCT_NUMBER is not null").withColumn(
        "BRANCH_CODE", F.col("BRANCH_CODE").cast("bigint"))
    place = lambda day: [F.col("PRODUCT_NUMBER").alias("product_number"), F.col("BRANCH_CODE").alias("branch_code"),
                         F.year(day).alias("inventory_year"), F.month(day).alias("inventory_month")]
    sold = lines.groupBy(*place("SHIP_DATE")).agg(F.sum("QUANTITY").alias("sold_units"))
    returns = latest_returns(spark, folder).withColumnRenamed("order_detail_code", "ORDER_DETAIL_CODE")
    of_code = line_of_code(current_lines(spark, folder), ["PRODUCT_NUMBER", F.col("BRANCH_CODE").cast("bigint").alias("BRANCH_CODE")])
    returned = returns.join(of_code, "ORDER_DETAIL_CODE").groupBy(*place("return_date")).agg(
        F.sum("return_quantity").alias("returned_units"))
    month = F.col("inventory_year") * 12 + F.col("inventory_month")
    earlier = Window.partitionBy("product_number", "branch_code").orderBy(month)
    opening = F.when(F.lag(month).over(earlier) == month - 1, F.lag("closing_inventory").over(earlier)).cast("bigint")
    ledger = stock.withColumn("opening_units", opening).join(sold, key, "left").join(returned, key, "left").select(
        *key, "opening_units", F.coalesce("sold_units", F.lit(0)).cast("bigint").alias("sold_units"),
        F.coalesce("returned_units", F.lit(0)).cast("bigint").alias("returned_units"),
        F.col("closing_inventory").cast("bigint").alias("closing_units"),
        (F.col("closing_inventory") * F.col("unit_cost")).cast("decimal(29,2)").alias("stock_value"))
    unexplained = F.expr("closing_units - opening_units + sold_units - returned_units")
    return ledger.select(*key, "opening_units", "sold_units", "returned_units", "closing_units",
                         unexplained.alias("unexplained_units"), "stock_value")


STOCK_LEDGER_SQL = f"""
WITH s AS (
  SELECT *, inventory_year * 12 + inventory_month AS m FROM inventory_levels
  WHERE product_number IS NOT NULL AND inventory_year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_number, branch_code, inventory_year, inventory_month
                             ORDER BY data_date DESC, closing_inventory DESC NULLS LAST, unit_cost DESC NULLS LAST) = 1),
l AS (SELECT * REPLACE (BRANCH_CODE::BIGINT AS BRANCH_CODE) FROM ({CURRENT_LINES_SQL})),
sold AS (SELECT PRODUCT_NUMBER AS p, BRANCH_CODE AS b, year(SHIP_DATE) * 12 + month(SHIP_DATE) AS m, sum(QUANTITY) AS n
         FROM l GROUP BY 1, 2, 3),
r AS (SELECT * FROM returned_item WHERE return_code IS NOT NULL AND order_detail_code IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY return_code ORDER BY data_date DESC, order_detail_code DESC,
        return_reason_code DESC NULLS LAST, return_date DESC, return_quantity DESC) = 1),
c AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY ORDER_DETAIL_CODE ORDER BY ORDER_NUMBER) = 1),
back AS (SELECT PRODUCT_NUMBER AS p, BRANCH_CODE AS b, year(return_date) * 12 + month(return_date) AS m,
                sum(return_quantity) AS n FROM r JOIN c ON c.ORDER_DETAIL_CODE = r.order_detail_code GROUP BY 1, 2, 3)
SELECT s.product_number, s.branch_code, s.inventory_year, s.inventory_month, o.closing_inventory AS opening_units,
       coalesce(sold.n, 0) AS sold_units, coalesce(back.n, 0) AS returned_units, s.closing_inventory AS closing_units,
       s.closing_inventory - o.closing_inventory + coalesce(sold.n, 0) - coalesce(back.n, 0) AS unexplained_units,
       s.closing_inventory * s.unit_cost AS stock_value
FROM s LEFT JOIN s o ON o.product_number = s.product_number AND o.branch_code = s.branch_code AND o.m = s.m - 1
LEFT JOIN sold ON sold.p = s.product_number AND sold.b = s.branch_code AND sold.m = s.m
LEFT JOIN back ON back.p = s.product_number AND back.b = s.branch_code AND back.m = s.m
"""
