"""Sales KPIs and operational reports over the current order lines.

Every report aggregates before it joins: lines are summed per product, month
or code first, and only those small aggregates meet the lookups.  That keeps
the hot product and the hot retailer from skewing any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from larder.functions.dates import month_start, strict_trimmed_date
from larder.functions.text import normalise_name
from larder.operators.dedupe import first_per_key, latest_per_key
from larder.plans.orders import current_lines
from larder.plans.validation import accepted_rows
from larder.sources.tables import read_table

MONEY = "decimal(38,2)"


def _revenue(q="QUANTITY", p="UNIT_SALE_PRICE"):
    return F.col(q) * F.col(p)


def dated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines with an order date, with their revenue."""
    return (current_lines(spark, folder).where(F.col("ORDER_DATE").isNotNull())
            .withColumn("REVENUE", _revenue()))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return (dated_lines(spark, folder)
            .groupBy(month_start(F.col("ORDER_DATE")).alias("month"))
            .agg(F.sum("REVENUE").cast(MONEY).alias("revenue")))


def _growth_against(monthly: DataFrame, months_back: int, prev_name: str) -> DataFrame:
    # The monthly table has one row per month, so this self-join is tiny.
    prev = monthly.select(F.add_months(F.col("month"), months_back).alias("month"),
                          F.col("revenue").alias(prev_name))
    out = monthly.join(prev, "month", "left")
    growth = F.when(F.col(prev_name) != 0,
                    (F.col("revenue").cast("double") - F.col(prev_name).cast("double"))
                    / F.col(prev_name).cast("double"))
    return out.select("month", "revenue", prev_name, growth.alias("growth"))


def mom_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue against the previous calendar month."""
    return _growth_against(monthly_revenue(spark, folder), 1, "prev_revenue")


def yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue against the same month a year earlier."""
    return _growth_against(monthly_revenue(spark, folder), 12, "prev_year_revenue")


def _lines_sql(where: str = "ORDER_DATE IS NOT NULL") -> str:
    from larder.plans.orders import CURRENT_LINES_SQL
    return f"(SELECT *, QUANTITY * UNIT_SALE_PRICE AS REVENUE FROM ({CURRENT_LINES_SQL}) WHERE {where})"


MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH m AS (SELECT date_trunc('month', ORDER_DATE)::DATE AS month, sum(REVENUE) AS revenue
           FROM {_lines_sql()} GROUP BY 1)
SELECT a.month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN (a.revenue::DOUBLE - b.revenue::DOUBLE) / b.revenue::DOUBLE END AS growth
FROM m a LEFT JOIN m b ON b.month = a.month - INTERVAL 1 MONTH
"""

YEARLY_REVENUE_GROWTH_SQL = f"""
WITH m AS (SELECT date_trunc('month', ORDER_DATE)::DATE AS month, sum(REVENUE) AS revenue
           FROM {_lines_sql()} GROUP BY 1)
SELECT a.month, a.revenue, b.revenue AS prev_year_revenue,
       CASE WHEN b.revenue <> 0 THEN (a.revenue::DOUBLE - b.revenue::DOUBLE) / b.revenue::DOUBLE END AS growth
FROM m a LEFT JOIN m b ON b.month = a.month - INTERVAL 12 MONTH
"""


def revenue_by_product_month(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and revenue per product and order month."""
    return (dated_lines(spark, folder).where(F.col("PRODUCT_NUMBER").isNotNull())
            .groupBy(F.col("PRODUCT_NUMBER").alias("product_number"),
                     month_start(F.col("ORDER_DATE")).alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("QUANTITY").cast("bigint").alias("units"),
                 F.sum("REVENUE").cast(MONEY).alias("revenue")))


PRODUCT_MONTH_REVENUE_SQL = f"""
SELECT PRODUCT_NUMBER AS product_number, date_trunc('month', ORDER_DATE)::DATE AS month,
       count(*) AS lines, sum(QUANTITY) AS units, sum(REVENUE) AS revenue
FROM {_lines_sql("ORDER_DATE IS NOT NULL AND PRODUCT_NUMBER IS NOT NULL")} GROUP BY 1, 2
"""


def _product_year_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return (dated_lines(spark, folder).where(F.col("PRODUCT_NUMBER").isNotNull())
            .groupBy(F.col("PRODUCT_NUMBER").alias("product_number"),
                     F.year("ORDER_DATE").alias("year"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("REVENUE").alias("revenue"),
                 F.sum(_revenue("QUANTITY", "UNIT_COST")).alias("cost")))


def top_products_by_revenue(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue in each order year.

    Ranking runs over the per-(product, year) aggregate, partitioned by year.
    """
    per = _product_year_revenue(spark, folder)
    w = Window.partitionBy("year").orderBy(F.col("revenue").desc(), F.col("product_number").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("year", F.col("rank").cast("int"), "product_number", F.col("revenue").cast(MONEY)))


TOP_PRODUCTS_SQL = f"""
WITH p AS (SELECT PRODUCT_NUMBER AS product_number, year(ORDER_DATE) AS year, sum(REVENUE) AS revenue
           FROM {_lines_sql("ORDER_DATE IS NOT NULL AND PRODUCT_NUMBER IS NOT NULL")} GROUP BY 1, 2)
SELECT year, rank, product_number, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY revenue DESC, product_number) AS rank FROM p)
WHERE rank <= 10
"""


def rank_in_bands(rows: DataFrame, group: str, value: str, bands: int = 200) -> DataFrame:
    """Add ``rank``, 1 + how many rows of the same group have a greater value, and ``total``, the group's sum.

    A group's rows are cut into bands at approximate quantiles and ranked within
    their band, so no task sorts a whole group.  Equal values share a band, so
    the ranks are exact wherever the cuts lie.  Values must not be NULL.
    """
    cuts = [number / bands for number in range(1, bands)]
    per_group = rows.groupBy(F.col(group).alias("_group")).agg(
        F.array_distinct(F.percentile_approx(value, cuts)).alias("_cuts"), F.sum(value).alias("total"))
    banded = (rows.join(per_group, F.col(group).eqNullSafe(F.col("_group")))
              .withColumn("_band", F.size(F.filter("_cuts", lambda cut: cut > F.col(value)))).drop("_cuts"))
    sizes = banded.groupBy("_group", "_band").count()
    above = F.sum("count").over(Window.partitionBy("_group").orderBy("_band")) - F.col("count")
    offsets = sizes.select(F.col("_group").alias("_of"), F.col("_band").alias("_at"), above.alias("_above"))
    within = F.rank().over(Window.partitionBy("_group", "_band").orderBy(F.desc(value)))
    return (banded.withColumn("_rank", within)
            .join(offsets, F.col("_group").eqNullSafe(F.col("_of")) & (F.col("_band") == F.col("_at")))
            .withColumn("rank", (F.col("_above") + F.col("_rank")).cast("int"))
            .select(*rows.columns, "total", "rank"))


def retailer_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Retailers ranked by yearly revenue, with their share of the year."""
    per = (dated_lines(spark, folder)
           .groupBy(F.year("ORDER_DATE").alias("year"), F.col("RETAILER_SITE_CODE").alias("retailer_site_code"))
           .agg(F.sum("REVENUE").cast(MONEY).alias("revenue")))
    share = F.col("revenue").cast("double") / F.col("total").cast("double")
    return rank_in_bands(per, "year", "revenue").select("year", "retailer_site_code", "revenue", share.alias("share"), "rank")


RETAILER_RANK_SQL = f"""
WITH r AS (SELECT year(ORDER_DATE) AS year, RETAILER_SITE_CODE AS retailer_site_code, sum(REVENUE) AS revenue
           FROM {_lines_sql()} GROUP BY 1, 2)
SELECT year, retailer_site_code, revenue,
       revenue::DOUBLE / sum(revenue::DOUBLE) OVER (PARTITION BY year) AS share,
       rank() OVER (PARTITION BY year ORDER BY revenue DESC) AS rank
FROM r
"""


def gross_margin_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, cost and margin per product brand and order year."""
    per = _product_year_revenue(spark, folder)
    brands = (latest_per_key(read_table(spark, folder, "product"), ["product_number"])
              .where(F.col("product_brand_code").isNotNull())
              .select("product_number", "product_brand_code"))
    out = (per.join(brands, "product_number", "inner")
           .groupBy("product_brand_code", "year")
           .agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("cost").cast(MONEY).alias("cost")))
    margin = (F.col("revenue") - F.col("cost")).cast(MONEY)
    return out.select("product_brand_code", "year", "revenue", "cost", margin.alias("margin"),
                      F.when(F.col("revenue") != 0, margin.cast("double") / F.col("revenue").cast("double"))
                      .alias("margin_pct"))


def _latest_sql(table: str, key: str, cols: str) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in cols.split(", "))
    return (f"(SELECT * FROM {table} WHERE {key} IS NOT NULL QUALIFY row_number() OVER "
            f"(PARTITION BY {key} ORDER BY data_date DESC, {order}) = 1)")


PRODUCT_LATEST_SQL = _latest_sql(
    "product", "product_number",
    "base_product_number, product_color_code, product_size_code, product_brand_code, production_cost, "
    "introduction_date, discontinued_date, source_id")

BRAND_MARGIN_SQL = f"""
WITH l AS (SELECT * FROM {_lines_sql("ORDER_DATE IS NOT NULL AND PRODUCT_NUMBER IS NOT NULL")}),
b AS (SELECT l.*, p.product_brand_code FROM l JOIN {PRODUCT_LATEST_SQL} p ON l.PRODUCT_NUMBER = p.product_number
      WHERE p.product_brand_code IS NOT NULL),
g AS (SELECT product_brand_code, year(ORDER_DATE) AS year, sum(REVENUE) AS revenue,
             sum(QUANTITY * UNIT_COST) AS cost FROM b GROUP BY 1, 2)
SELECT product_brand_code, year, revenue, cost, revenue - cost AS margin,
       CASE WHEN revenue <> 0 THEN (revenue - cost)::DOUBLE / revenue::DOUBLE END AS margin_pct FROM g
"""


def sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per country of the selling warehouse and order year."""
    per = (dated_lines(spark, folder).where(F.col("COUNTRY_CODE").isNotNull())
           .groupBy(F.col("COUNTRY_CODE").cast("int").alias("country_code"), F.year("ORDER_DATE").alias("year"))
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("REVENUE").cast(MONEY).alias("revenue")))
    names = read_table(spark, folder, "country").select("country_code", "country_name")
    return per.join(names, "country_code", "left").select("country_code", "year", "country_name", "lines",
                                                          "revenue")


COUNTRY_REVENUE_SQL = f"""
WITH g AS (SELECT CAST(COUNTRY_CODE AS INTEGER) AS country_code, year(ORDER_DATE) AS year, count(*) AS lines,
                  sum(REVENUE) AS revenue
           FROM {_lines_sql("ORDER_DATE IS NOT NULL AND COUNTRY_CODE IS NOT NULL")} GROUP BY 1, 2)
SELECT g.country_code, g.year, c.country_name, g.lines, g.revenue
FROM g LEFT JOIN country c ON c.country_code = g.country_code
"""


def discount_depth_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Average discount per order method and order year."""
    per = (dated_lines(spark, folder)
           .groupBy(F.col("ORDER_METHOD_CODE").alias("order_method_code"), F.year("ORDER_DATE").alias("year"))
           .agg(F.count(F.lit(1)).alias("lines"),
                F.sum(_revenue("QUANTITY", "UNIT_PRICE")).cast(MONEY).alias("list_value"),
                F.sum("REVENUE").cast(MONEY).alias("sale_value")))
    names = read_table(spark, folder, "order_method").select("order_method_code",
                                                             F.col("order_method_en").alias("method_name"))
    out = per.join(names, "order_method_code", "left")
    return out.select("order_method_code", "year", "method_name", "lines", "list_value", "sale_value",
                      (F.lit(1.0) - F.col("sale_value").cast("double") / F.col("list_value").cast("double"))
                      .alias("discount"))


METHOD_DISCOUNT_SQL = f"""
WITH g AS (SELECT ORDER_METHOD_CODE AS order_method_code, year(ORDER_DATE) AS year, count(*) AS lines,
                  sum(QUANTITY * UNIT_PRICE) AS list_value, sum(REVENUE) AS sale_value
           FROM {_lines_sql()} GROUP BY 1, 2)
SELECT g.order_method_code, g.year, m.order_method_en AS method_name, g.lines, g.list_value, g.sale_value,
       1 - g.sale_value::DOUBLE / g.list_value::DOUBLE AS discount
FROM g LEFT JOIN order_method m ON m.order_method_code = g.order_method_code
"""


def _returned_codes(spark: SparkSession, folder: str) -> DataFrame:
    return (accepted_rows(spark, folder, "returned_item")
            .select(F.col("order_detail_code").alias("ORDER_DETAIL_CODE")).distinct()
            .withColumn("_returned", F.lit(True)))


def return_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each product's current lines that were returned at least once."""
    lines = current_lines(spark, folder).where(F.col("PRODUCT_NUMBER").isNotNull())
    flagged = lines.join(_returned_codes(spark, folder), "ORDER_DETAIL_CODE", "left")
    per = (flagged.groupBy(F.col("PRODUCT_NUMBER").alias("product_number"))
           .agg(F.count(F.lit(1)).alias("lines"), F.count("_returned").alias("returned_lines")))
    return per.withColumn("return_rate", F.col("returned_lines") / F.col("lines"))


PRODUCT_RETURN_RATE_SQL = f"""
WITH l AS (SELECT * FROM ({_lines_sql("PRODUCT_NUMBER IS NOT NULL")})),
r AS (SELECT DISTINCT order_detail_code FROM returned_item WHERE return_code IS NOT NULL
      AND order_detail_code IS NOT NULL)
SELECT l.PRODUCT_NUMBER AS product_number, count(*) AS lines, count(r.order_detail_code) AS returned_lines,
       count(r.order_detail_code)::DOUBLE / count(*) AS return_rate
FROM l LEFT JOIN r ON r.order_detail_code = l.ORDER_DETAIL_CODE GROUP BY 1
"""


def returns_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Returns, returned units and orphan returns per return reason."""
    returns = latest_per_key(accepted_rows(spark, folder, "returned_item"), ["return_code"])
    known = (read_table(spark, folder, "order_details").select("order_detail_code")
             .where(F.col("order_detail_code").isNotNull()).distinct().withColumn("_known", F.lit(True)))
    flagged = returns.join(known, "order_detail_code", "left")
    per = (flagged.groupBy("return_reason_code")
           .agg(F.count(F.lit(1)).alias("returns"), F.sum("return_quantity").cast("bigint").alias("returned_units"),
                F.count_if(F.col("_known").isNull()).alias("orphan_returns")))
    names = read_table(spark, folder, "return_reason").select(
        "return_reason_code", F.col("reason_description_en").alias("description"))
    return per.join(names, "return_reason_code", "left").select(
        "return_reason_code", "description", "returns", "returned_units", "orphan_returns")


RETURNS_BY_REASON_SQL = f"""
WITH r AS {_latest_sql("(SELECT * FROM returned_item WHERE order_detail_code IS NOT NULL)", "return_code",
                       "order_detail_code, return_reason_code, return_date, return_quantity, source_id")},
k AS (SELECT DISTINCT order_detail_code FROM order_details WHERE order_detail_code IS NOT NULL)
SELECT r.return_reason_code, rr.reason_description_en AS description, count(*) AS returns,
       sum(r.return_quantity) AS returned_units, count(*) FILTER (WHERE k.order_detail_code IS NULL) AS orphan_returns
FROM r LEFT JOIN k ON k.order_detail_code = r.order_detail_code
LEFT JOIN return_reason rr ON rr.return_reason_code = r.return_reason_code
GROUP BY 1, 2
"""


def _last_orders(spark: SparkSession, folder: str, landed_before=None) -> DataFrame:
    headers = accepted_rows(spark, folder, "order_header")
    if landed_before is not None:
        headers = headers.where(F.col("data_date") < F.lit(landed_before).cast("timestamp"))
    return (latest_per_key(headers, ["order_number"])
            .withColumn("order_day", strict_trimmed_date(F.col("order_date"))))


def order_fulfillment_time(spark: SparkSession, folder: str) -> DataFrame:
    """Days from order to close per order month, for closed orders."""
    orders = _last_orders(spark, folder).where(F.col("order_day").isNotNull()
                                               & F.col("order_close_date").isNotNull())
    days = F.datediff("order_close_date", "order_day")
    return (orders.groupBy(month_start(F.col("order_day")).alias("order_month"))
            .agg(F.count(F.lit(1)).alias("closed_orders"), F.avg(days).alias("avg_days"),
                 F.max(days).cast("int").alias("max_days")))


HEADER_LATEST_SQL = _latest_sql(
    "(SELECT * FROM order_header WHERE retailer_name IS NOT NULL AND order_date IS NOT NULL)", "order_number",
    "retailer_name, retailer_site_code, order_date, order_close_date, branch_code, order_method_code, source_id")

_ORDER_DAY = ("CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
              "THEN try_strptime(trim(order_date), '%Y-%m-%d')::DATE END")

FULFILLMENT_TIME_SQL = f"""
WITH o AS (SELECT *, {_ORDER_DAY} AS d FROM {HEADER_LATEST_SQL})
SELECT date_trunc('month', d)::DATE AS order_month, count(*) AS closed_orders,
       avg(order_close_date - d) AS avg_days, max(order_close_date - d) AS max_days
FROM o WHERE d IS NOT NULL AND order_close_date IS NOT NULL GROUP BY 1
"""


def open_orders_aging(spark: SparkSession, folder: str, report_day: str = "2025-03-31") -> DataFrame:
    """Age buckets of orders still open on ``report_day``."""
    r = F.lit(report_day).cast("date")
    orders = (_last_orders(spark, folder, F.date_add(r, 1))
              .where(F.col("order_day").isNotNull() & (F.col("order_day") <= r)
                     & F.col("order_close_date").isNull()))
    age = F.datediff(r, F.col("order_day"))
    bucket = (F.when(age <= 30, "0-30").when(age <= 90, "31-90").when(age <= 365, "91-365").otherwise(">365"))
    return orders.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("orders"),
                                                      F.min("order_day").alias("oldest_order_date"))


OPEN_ORDERS_AGING_SQL = f"""
WITH o AS (SELECT *, {_ORDER_DAY} AS d FROM {_latest_sql(
    "(SELECT * FROM order_header WHERE retailer_name IS NOT NULL AND order_date IS NOT NULL "
    "AND data_date < DATE '2025-04-01')", "order_number",
    "retailer_name, retailer_site_code, order_date, order_close_date, branch_code, order_method_code, source_id")})
SELECT CASE WHEN DATE '2025-03-31' - d <= 30 THEN '0-30' WHEN DATE '2025-03-31' - d <= 90 THEN '31-90'
            WHEN DATE '2025-03-31' - d <= 365 THEN '91-365' ELSE '>365' END AS bucket,
       count(*) AS orders, min(d) AS oldest_order_date
FROM o WHERE d IS NOT NULL AND d <= DATE '2025-03-31' AND order_close_date IS NULL GROUP BY 1
"""


def late_arriving_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose first landing came 30 or more days after the order date, per order month."""
    first = first_per_key(read_table(spark, folder, "order_header"), ["order_number"])
    first = first.select(strict_trimmed_date(F.col("order_date")).alias("d"),
                         F.to_date("data_date").alias("landed")).where(F.col("d").isNotNull())
    delay = F.datediff("landed", "d")
    per = first.groupBy(month_start(F.col("d")).alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(delay >= 30).alias("late_orders"),
        F.max(delay).cast("int").alias("max_delay_days"))
    return per.select("order_month", "orders", "late_orders",
                      (F.col("late_orders") / F.col("orders")).alias("late_share"), "max_delay_days")


LATE_ORDERS_SQL = f"""
WITH f AS (SELECT * FROM order_header WHERE order_number IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY data_date,
             retailer_name NULLS FIRST, retailer_site_code NULLS FIRST, order_date NULLS FIRST,
             order_close_date NULLS FIRST, branch_code NULLS FIRST, order_method_code NULLS FIRST,
             source_id NULLS FIRST) = 1),
o AS (SELECT {_ORDER_DAY} AS d, data_date::DATE AS landed FROM f)
SELECT date_trunc('month', d)::DATE AS order_month, count(*) AS orders,
       count(*) FILTER (WHERE landed - d >= 30) AS late_orders,
       (count(*) FILTER (WHERE landed - d >= 30))::DOUBLE / count(*) AS late_share,
       max(landed - d) AS max_delay_days
FROM o WHERE d IS NOT NULL GROUP BY 1
"""


def inventory_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Product-years holding stock with no sales that year."""
    inv = accepted_rows(spark, folder, "inventory_levels").distinct()
    stock = inv.groupBy("product_number", "inventory_year").agg(
        F.countDistinct("inventory_month").alias("months_reported"),
        F.avg("closing_inventory").alias("avg_closing_inventory"))
    sold = (dated_lines(spark, folder).where(F.col("PRODUCT_NUMBER").isNotNull())
            .select(F.col("PRODUCT_NUMBER").alias("product_number"),
                    F.year("ORDER_DATE").alias("inventory_year")).distinct())
    return stock.join(sold, ["product_number", "inventory_year"], "left_anti").select(
        "product_number", "inventory_year", "months_reported", "avg_closing_inventory")


INVENTORY_WITHOUT_SALES_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM inventory_levels WHERE product_number IS NOT NULL AND inventory_year IS NOT NULL),
s AS (SELECT DISTINCT PRODUCT_NUMBER AS p, year(ORDER_DATE) AS y
      FROM {_lines_sql("ORDER_DATE IS NOT NULL AND PRODUCT_NUMBER IS NOT NULL")})
SELECT product_number, inventory_year, count(DISTINCT inventory_month) AS months_reported,
       avg(closing_inventory) AS avg_closing_inventory
FROM i WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.p = i.product_number AND s.y = i.inventory_year)
GROUP BY 1, 2
"""


def order_line_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose quantity or sale price changed after first landing."""
    lines = accepted_rows(spark, folder, "order_details")
    per = lines.groupBy("order_detail_code", "order_number").agg(
        F.min("quantity").alias("_qmin"), F.max("quantity").alias("_qmax"),
        F.min("unit_sale_price").alias("_pmin"), F.max("unit_sale_price").alias("_pmax"),
        F.min(F.struct("data_date", "quantity", "unit_sale_price")).alias("_first"),
        F.max(F.struct("data_date", "quantity", "unit_sale_price")).alias("_last"),
        F.countDistinct("data_date").alias("versions"))
    return (per.where((F.col("_qmin") != F.col("_qmax")) | (F.col("_pmin") != F.col("_pmax")))
            .select("order_detail_code", "order_number",
                    F.col("_first.quantity").alias("first_quantity"), F.col("_last.quantity").alias("last_quantity"),
                    F.col("_first.unit_sale_price").alias("first_sale_price"),
                    F.col("_last.unit_sale_price").alias("last_sale_price"), "versions",
                    F.col("_first.data_date").alias("first_landed"), F.col("_last.data_date").alias("last_landed")))


LINE_CORRECTIONS_SQL = """
WITH a AS (SELECT * FROM order_details WHERE order_detail_code IS NOT NULL AND order_number IS NOT NULL
           AND quantity > 0 AND unit_cost > 0 AND unit_price > 0 AND unit_sale_price > 0)
SELECT order_detail_code, order_number,
       arg_min(quantity, (data_date, quantity, unit_sale_price)) AS first_quantity,
       arg_max(quantity, (data_date, quantity, unit_sale_price)) AS last_quantity,
       arg_min(unit_sale_price, (data_date, quantity, unit_sale_price)) AS first_sale_price,
       arg_max(unit_sale_price, (data_date, quantity, unit_sale_price)) AS last_sale_price,
       count(DISTINCT data_date) AS versions, min(data_date) AS first_landed, max(data_date) AS last_landed
FROM a GROUP BY 1, 2
HAVING count(DISTINCT quantity) > 1 OR count(DISTINCT unit_sale_price) > 1
"""


def daily_volume_anomalies(spark: SparkSession, folder: str, window_days: int = 28,
                           threshold: float = 3.0) -> DataFrame:
    """Landing days whose order line volume departs from the previous four weeks.

    Rows are counted per day with map-side combining; the calendar of days
    (one row per day, bounded by the date range, not by the data size) is
    then scanned with a trailing window.
    """
    per_day = (read_table(spark, folder, "order_details")
               .groupBy(F.to_date("data_date").alias("day")).agg(F.count(F.lit(1)).alias("rows")))
    bounds = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    days = calendar.join(per_day, "day", "left").select("day", F.coalesce("rows", F.lit(0)).alias("rows"))
    # A single ordered frame over the calendar: one row per day, a few
    # thousand rows at most.
    w = Window.orderBy("day").rowsBetween(-window_days, -1)
    w_idx = Window.orderBy("day")
    out = days.select(
        "day", "rows", F.row_number().over(w_idx).alias("_i"),
        F.avg(F.col("rows").cast("double")).over(w).alias("_mean"),
        F.stddev_pop(F.col("rows").cast("double")).over(w).alias("_sd"))
    full = F.col("_i") > window_days
    mean = F.when(full, F.col("_mean"))
    sd = F.when(full, F.col("_sd"))
    return out.select("day", F.col("rows").cast("bigint"), mean.alias("trailing_mean"), sd.alias("trailing_sd"),
                      F.coalesce(full & (F.abs(F.col("rows") - F.col("_mean")) > threshold * F.col("_sd")),
                                 F.lit(False)).alias("is_anomaly"))


VOLUME_ANOMALIES_SQL = """
WITH c AS (SELECT data_date::DATE AS day, count(*) AS n FROM order_details GROUP BY 1),
cal AS (SELECT unnest(generate_series((SELECT min(day) FROM c), (SELECT max(day) FROM c), INTERVAL 1 DAY))::DATE AS day),
d AS (SELECT cal.day, coalesce(c.n, 0) AS rows FROM cal LEFT JOIN c USING (day)),
w AS (SELECT day, rows, row_number() OVER (ORDER BY day) AS i,
             avg(rows::DOUBLE) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS m,
             stddev_pop(rows::DOUBLE) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS s FROM d)
SELECT day, rows, CASE WHEN i > 28 THEN m END AS trailing_mean, CASE WHEN i > 28 THEN s END AS trailing_sd,
       coalesce(i > 28 AND abs(rows - m) > 3 * s, false) AS is_anomaly
FROM w
"""


def retailer_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Retailers whose name is written inconsistently across orders or against the retailer file."""
    orders = read_table(spark, folder, "order_header").select(
        "retailer_site_code", "retailer_name", normalise_name(F.col("retailer_name")).alias("norm"))
    files = (latest_per_key(read_table(spark, folder, "retailer"), ["retailer_site_code"])
             .select("retailer_site_code", normalise_name(F.col("retailer_name")).alias("file_name")))
    # Names are counted per retailer before meeting the file, so the busiest
    # retailer contributes one row per distinct name, not one per order.
    names = (orders.groupBy("retailer_site_code", "retailer_name", "norm")
             .agg(F.count(F.lit(1)).alias("_n")))
    joined = names.join(files, "retailer_site_code", "left")
    per = joined.groupBy("retailer_site_code").agg(
        F.count_distinct("retailer_name").alias("raw_variants"),
        F.count_distinct("norm").alias("normal_variants"),
        F.first("file_name", ignorenulls=True).alias("file_name"),
        F.coalesce(F.sum(F.when(F.col("norm").isNotNull() & ~F.col("norm").eqNullSafe(F.col("file_name")),
                                F.col("_n"))), F.lit(0)).cast("bigint").alias("mismatched_orders"))
    return per.where((F.col("raw_variants") > 1) | (F.col("mismatched_orders") > 0))


def approx_distinct_retailers_by_month(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct retailers ordering per month (HyperLogLog++, mergeable across tasks)."""
    headers = accepted_rows(spark, folder, "order_header").select(
        "retailer_site_code", strict_trimmed_date(F.col("order_date")).alias("d")).where(F.col("d").isNotNull())
    return headers.groupBy(month_start(F.col("d")).alias("order_month")).agg(
        F.approx_count_distinct("retailer_site_code", rsd).alias("distinct_retailers"))


def approx_line_value_quantiles(spark: SparkSession, folder: str, accuracy: int = 2000) -> DataFrame:
    """Approximate median and 95th percentile of line value per month (mergeable sketches)."""
    lines = dated_lines(spark, folder).select(month_start(F.col("ORDER_DATE")).alias("month"),
                                              F.col("REVENUE").cast("double").alias("v"))
    q = F.percentile_approx("v", [0.5, 0.95], accuracy)
    return (lines.groupBy("month").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("month", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def heavy_hitter_products(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all order line rows, with their row counts.

    Counts per product are combined map-side, so each task ships one partial
    count per product it saw; the counts are exact, well inside the tolerance
    of an approximate sketch.
    """
    rows = read_table(spark, folder, "order_details").where(F.col("product_number").isNotNull())
    per = rows.groupBy("product_number").agg(F.count(F.lit(1)).alias("est_rows"))
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    return (per.crossJoin(F.broadcast(total)).where(F.col("est_rows") >= F.lit(share) * F.col("_total"))
            .select("product_number", "est_rows"))


HEAVY_HITTERS_SQL = """
SELECT product_number, count(*) AS est_rows FROM order_details WHERE product_number IS NOT NULL
GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_details WHERE product_number IS NOT NULL)
"""


def sample_lines_for_audit(spark: SparkSession, folder: str, seed: int = 7, rate: float = 0.01) -> DataFrame:
    """A reproducible ~1% sample of current accepted lines, decided by key and seed only."""
    lines = latest_per_key(accepted_rows(spark, folder, "order_details"), ["order_detail_code", "order_number"])
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.col("order_detail_code"), F.col("order_number"), F.lit(seed)), F.lit(buckets))
    return (lines.where(h < F.lit(int(rate * buckets)))
            .select("order_detail_code", "order_number", month_start(F.to_date("data_date")).alias("landing_month")))


def resolve_base_product(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's root base product and the number of variant links to it."""
    from larder.operators.chains import resolve_roots
    products = latest_per_key(read_table(spark, folder, "product"), ["product_number"]).select(
        "product_number", "base_product_number")
    return resolve_roots(products, "product_number", "base_product_number").select(
        "product_number", F.col("root").alias("root_product_number"), "depth")


def base_product_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue rolled up from variants to their root base products, per order year."""
    per = _product_year_revenue(spark, folder)
    roots = resolve_base_product(spark, folder).where(F.col("root_product_number").isNotNull())
    joined = per.join(roots, "product_number", "inner")
    return joined.groupBy("root_product_number", "year").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue").cast(MONEY).alias("revenue"))


def inventory_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Months of stock cover per product, branch and inventory month.

    Closing stock (the last landed accepted report of that product, branch
    and month) divided by the average monthly units the branch sold of the
    product over the three months ending that month; NULL when it sold none.
    Sales are summed per product, branch and month before the range join, so
    the busiest product adds one row per branch and month.
    """
    inv = accepted_rows(spark, folder, "inventory_levels").where(F.col("inventory_month").isNotNull())
    inv = latest_per_key(inv, ["product_number", "branch_code", "inventory_year", "inventory_month"]).select(
        "product_number", "branch_code", F.make_date("inventory_year", "inventory_month", F.lit(1)).alias("month"),
        "closing_inventory")
    sales = (dated_lines(spark, folder).where(F.col("PRODUCT_NUMBER").isNotNull())
             .groupBy(F.col("PRODUCT_NUMBER").alias("product_number"),
                      F.col("BRANCH_CODE").cast("bigint").alias("branch_code"),
                      month_start(F.col("ORDER_DATE")).alias("_m"))
             .agg(F.sum("QUANTITY").alias("_units")))
    cond = ((inv["product_number"] == sales["product_number"]) & (inv["branch_code"] == sales["branch_code"])
            & (sales["_m"] >= F.add_months(inv["month"], -2)) & (sales["_m"] <= inv["month"]))
    joined = inv.join(sales, cond, "left").groupBy(inv["product_number"], inv["branch_code"], inv["month"],
                                                   inv["closing_inventory"]).agg(F.sum("_units").alias("_u3"))
    avg_units = (F.coalesce(F.col("_u3"), F.lit(0)) / 3.0)
    return joined.select("product_number", "branch_code", "month", "closing_inventory",
                         avg_units.alias("avg_monthly_units"),
                         F.when(avg_units > 0, F.col("closing_inventory") / avg_units).alias("months_of_cover"))


INVENTORY_COVER_SQL = f"""
WITH i AS (SELECT * FROM inventory_levels WHERE product_number IS NOT NULL AND inventory_year IS NOT NULL
             AND inventory_month IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY product_number, branch_code, inventory_year, inventory_month
             ORDER BY data_date DESC, closing_inventory DESC NULLS LAST, unit_cost DESC NULLS LAST,
                      source_id DESC NULLS LAST) = 1),
s AS (SELECT PRODUCT_NUMBER AS p, CAST(BRANCH_CODE AS BIGINT) AS b, date_trunc('month', ORDER_DATE)::DATE AS m,
             sum(QUANTITY) AS u
      FROM {_lines_sql("ORDER_DATE IS NOT NULL AND PRODUCT_NUMBER IS NOT NULL")} GROUP BY 1, 2, 3),
j AS (SELECT i.product_number, i.branch_code, make_date(i.inventory_year, i.inventory_month, 1) AS month,
             i.closing_inventory, coalesce(sum(s.u), 0)::DOUBLE / 3.0::DOUBLE AS avg_monthly_units
      FROM i LEFT JOIN s ON s.p = i.product_number AND s.b = i.branch_code
        AND s.m BETWEEN make_date(i.inventory_year, i.inventory_month, 1) - INTERVAL 2 MONTH
                    AND make_date(i.inventory_year, i.inventory_month, 1)
      GROUP BY 1, 2, 3, 4)
SELECT *, CASE WHEN avg_monthly_units > 0 THEN closing_inventory / avg_monthly_units END AS months_of_cover FROM j
"""
