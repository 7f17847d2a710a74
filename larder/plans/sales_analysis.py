"""The dashboard's sales cube, products that are often ordered together, and what drives yearly growth."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from larder.functions.dates import month_start
from larder.operators.dedupe import latest_per_key
from larder.plans.orders import CURRENT_LINES_SQL, current_lines
from larder.plans.reports import MONEY, PRODUCT_LATEST_SQL, dated_lines
from larder.session import run_folder
from larder.sources.tables import read_table

CUBE_DIMENSIONS = ("order_month", "country_code", "product_brand_code", "order_method_code")
PRODUCTS_A_TASK = 500
CELLS_A_TASK = 200_000


def sales_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by all cube dimensions and retailer, the finest grain from which every subtotal follows.

    An order has one month, country, method and retailer, but may hold several
    brands.  ``brand_orders`` counts it under each of them, ``orders`` once.
    """
    brands = latest_per_key(read_table(spark, folder, "product"), ["product_number"]).select(
        F.col("product_number").alias("PRODUCT_NUMBER"), "product_brand_code")
    lines = dated_lines(spark, folder).join(brands, "PRODUCT_NUMBER", "left")
    header = (month_start(F.col("ORDER_DATE")).alias("order_month"), F.col("COUNTRY_CODE").cast("int").alias("country_code"),
              F.col("ORDER_METHOD_CODE").alias("order_method_code"), F.col("RETAILER_SITE_CODE").alias("retailer"))
    per_order = lines.groupBy("ORDER_NUMBER", *header, "product_brand_code").agg(
        F.count("*").alias("lines"), F.sum("QUANTITY").alias("units"), F.sum("REVENUE").alias("revenue"),
        F.sum(F.col("QUANTITY") * F.col("UNIT_COST")).alias("cost"))
    first = F.row_number().over(Window.partitionBy("ORDER_NUMBER").orderBy("product_brand_code")) == 1
    return per_order.withColumn("first", first).groupBy(*CUBE_DIMENSIONS, "retailer").agg(
        F.count("*").alias("brand_orders"), F.count_if("first").alias("orders"),
        *[F.sum(c).alias(c) for c in ("lines", "units", "revenue", "cost")])


def level_name(dimensions) -> str:
    return "".join("01"[d in dimensions] for d in CUBE_DIMENSIONS)


def first_cells(cells: DataFrame) -> DataFrame:
    """``cells`` with a flag for every level: whether no earlier cell of its retailer has the same values there.

    The flags of a level add up to its distinct retailers.  Each order of a
    retailer's cells serves all levels that its leading dimensions form.
    """
    month, country, brand, method = CUBE_DIMENSIONS
    for order in ((month, country, brand, method), (country, brand, method, month), (brand, method, month, country),
                  (method, month, country, brand), (month, brand, country, method), (country, method, month, brand)):
        by_retailer, flags = Window.partitionBy("retailer").orderBy(*order), {}
        first = F.row_number().over(by_retailer) == 1
        for length in range(len(order) + 1):
            if length:
                first = first | ~F.col(order[length - 1]).eqNullSafe(F.lag(order[length - 1]).over(by_retailer))
            flags[f"first_{level_name(order[:length])}"] = F.col("retailer").isNotNull() & first
        cells = cells.select("*", *[flag.alias(name) for name, flag in flags.items() if name not in cells.columns])
    return cells


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Write and read back the sales figures for every subset of the cube's dimensions.

    Retailers are told apart only at the finest level, so the subtotals are
    sums over few rows.  The finest cells are stored first; their number sets
    how many tasks share them, so a task's memory does not grow with the sales.
    """
    root = run_folder(spark, "sales_cube")
    sales_cells(spark, folder).write.parquet(f"{root}/cells")
    cells = spark.read.parquet(f"{root}/cells")
    cells = cells.repartition(1 + cells.count() // CELLS_A_TASK, "retailer")
    measures = ("lines", "orders", "brand_orders", "units", "revenue", "cost")
    subsets = [tuple(d for d, used in zip(CUBE_DIMENSIONS, chosen) if used)
               for chosen in product((False, True), repeat=len(CUBE_DIMENSIONS))]
    finest = first_cells(cells).groupBy(*CUBE_DIMENSIONS).agg(
        *[F.sum(m).alias(m) for m in measures], *[F.count_if(f"first_{level_name(s)}").alias(f"first_{level_name(s)}") for s in subsets])
    levels = F.array(*[F.struct(
        F.lit(level_name(subset)).alias("level"),
        *[(F.col(d) if d in subset else F.lit(None).cast("date" if d == "order_month" else "int")).alias(d) for d in CUBE_DIMENSIONS],
        F.col(f"first_{level_name(subset)}").alias("retailers")) for subset in subsets])
    spread = finest.select(F.explode(levels).alias("at"), *measures).select("at.*", *measures)
    totals = spread.groupBy("level", *CUBE_DIMENSIONS).agg(*[F.sum(m).alias(m) for m in ("retailers", *measures)])
    with_brand = F.substring("level", 1 + CUBE_DIMENSIONS.index("product_brand_code"), 1) == "1"
    path = f"{root}/sales_cube"
    totals.select("level", *CUBE_DIMENSIONS, "lines", F.when(with_brand, F.col("brand_orders")).otherwise(F.col("orders")).alias("orders"),
                  "retailers", "units", F.col("revenue").cast(MONEY), F.col("cost").cast(MONEY)).write.parquet(path)
    return spark.read.parquet(path)


SALES_CUBE_SQL = f"""
WITH l AS (
  SELECT date_trunc('month', ORDER_DATE)::DATE AS order_month, COUNTRY_CODE::INT AS country_code,
         p.product_brand_code, ORDER_METHOD_CODE AS order_method_code, ORDER_NUMBER, RETAILER_SITE_CODE, QUANTITY,
         QUANTITY * UNIT_SALE_PRICE AS revenue, QUANTITY * UNIT_COST AS cost
  FROM ({CURRENT_LINES_SQL}) c LEFT JOIN {PRODUCT_LATEST_SQL} p ON p.product_number = c.PRODUCT_NUMBER
  WHERE ORDER_DATE IS NOT NULL)
SELECT concat(1 - grouping(order_month), 1 - grouping(country_code), 1 - grouping(product_brand_code),
              1 - grouping(order_method_code)) AS level,
       order_month, country_code, product_brand_code, order_method_code, count(*) AS lines,
       count(DISTINCT ORDER_NUMBER) AS orders, count(DISTINCT RETAILER_SITE_CODE) AS retailers, sum(QUANTITY) AS units,
       sum(revenue) AS revenue, sum(cost) AS cost
FROM l GROUP BY CUBE (order_month, country_code, product_brand_code, order_method_code)
HAVING count(*) > 0
"""


def frequent_pairs(held: DataFrame, least: int, products_a_task: int = PRODUCTS_A_TASK) -> DataFrame:
    """``product_a``, ``product_b`` and ``orders_both`` for pairs that at least ``least`` orders hold.

    ``held`` has the distinct products of each order.  Products in fewer orders
    can form no such pair and go first.  The products of a very large order are
    dealt over groups, each of which meets all of them in a task of its own.
    """
    common = held.groupBy("product").count().where(F.col("count") >= least).select("product")
    kept = held.join(common, "product").withColumn("groups", F.ceil(
        F.count("*").over(Window.partitionBy("order")) / products_a_task).cast("long"))
    every = kept.select("order", F.col("product").alias("product_a"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("group"))
    dealt = kept.select("order", F.col("product").alias("product_b"), F.pmod(F.xxhash64("product"), "groups").alias("group"))
    pairs = every.join(dealt, ["order", "group"]).where("product_a < product_b")
    return pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_both")).where(F.col("orders_both") >= least)


def products_bought_together(spark: SparkSession, folder: str, least: int = 5) -> DataFrame:
    """Pairs of products in at least ``least`` orders, and how much more often than by chance."""
    path = f"{run_folder(spark, 'products_bought_together')}/held"
    (current_lines(spark, folder).where("PRODUCT_NUMBER is not null")
     .select(F.col("ORDER_NUMBER").alias("order"), F.col("PRODUCT_NUMBER").alias("product")).distinct().write.parquet(path))
    held = spark.read.parquet(path)
    orders = held.select("order").distinct().count()
    per_product = held.groupBy("product").agg(F.count("*").alias("orders"))
    named = lambda side: per_product.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    pairs = frequent_pairs(held, least).join(named("a"), "product_a").join(named("b"), "product_b")
    lift = F.col("orders_both").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


PRODUCT_PAIRS_SQL = f"""
WITH h AS (SELECT DISTINCT ORDER_NUMBER, PRODUCT_NUMBER AS p FROM ({CURRENT_LINES_SQL}) WHERE PRODUCT_NUMBER IS NOT NULL),
c AS (SELECT p, count(*) AS n FROM h GROUP BY 1),
b AS (SELECT x.p AS product_a, y.p AS product_b, count(*) AS orders_both
      FROM h x JOIN h y ON x.ORDER_NUMBER = y.ORDER_NUMBER AND x.p < y.p GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT product_a, product_b, orders_both, a.n AS orders_a, d.n AS orders_b,
       orders_both::DOUBLE * (SELECT count(DISTINCT ORDER_NUMBER) FROM h) / (a.n::DOUBLE * d.n) AS lift
FROM b JOIN c a ON a.p = product_a JOIN c d ON d.p = product_b
"""


def yoy_growth_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's revenue growth over a year, split into units, prices, and products gained and lost.

    A product's month is compared with its month a year earlier by giving every
    month's sums to both months they concern, so no join is needed.
    """
    month = month_start(F.col("ORDER_DATE"))
    sold = dated_lines(spark, folder).groupBy(F.col("PRODUCT_NUMBER").alias("product"), month.alias("sold_in")).agg(
        F.sum("QUANTITY").alias("units"), F.sum("REVENUE").cast(MONEY).alias("revenue"))
    sides = F.array(F.struct(F.col("sold_in").alias("month"), F.lit(True).alias("now")),
                    F.struct(F.add_months("sold_in", 12).alias("month"), F.lit(False).alias("now")))
    now, before = F.col("now"), ~F.col("now")
    compared = sold.select("product", "units", "revenue", F.inline(sides)).groupBy("product", "month").agg(
        F.max(F.when(now, F.col("units"))).alias("units"), F.max(F.when(now, F.col("revenue"))).alias("revenue"),
        F.max(F.when(before, F.col("units"))).alias("old_units"), F.max(F.when(before, F.col("revenue"))).alias("old_revenue"))
    at_old_price = F.col("units") * F.col("old_revenue").cast("double") / F.col("old_units")
    money = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast(MONEY)
    effect = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    return compared.groupBy("month").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("old_revenue").cast(MONEY).alias("prev_year_revenue"),
        money(F.when(F.col("old_revenue").isNull(), F.col("revenue"))).alias("gained"),
        money(F.when(F.col("revenue").isNull(), -F.col("old_revenue"))).alias("lost"),
        effect(at_old_price - F.col("old_revenue").cast("double")).alias("volume_effect"),
        effect(F.col("revenue").cast("double") - at_old_price).alias("price_effect"),
    ).where("revenue is not null and prev_year_revenue is not null")


GROWTH_DRIVERS_SQL = f"""
WITH p AS (SELECT date_trunc('month', ORDER_DATE)::DATE AS month, coalesce(PRODUCT_NUMBER, -1) AS product,
                  sum(QUANTITY)::DOUBLE AS units, sum(QUANTITY * UNIT_SALE_PRICE) AS revenue
           FROM ({CURRENT_LINES_SQL}) WHERE ORDER_DATE IS NOT NULL GROUP BY 1, 2),
old AS (SELECT (month + INTERVAL 12 MONTH)::DATE AS month, product, units, revenue FROM p)
SELECT month, sum(p.revenue) AS revenue, sum(old.revenue) AS prev_year_revenue,
       coalesce(sum(p.revenue) FILTER (old.product IS NULL), 0) AS gained,
       coalesce(-sum(old.revenue) FILTER (p.product IS NULL), 0) AS lost,
       coalesce(sum((p.units - old.units) * (old.revenue::DOUBLE / old.units)), 0) AS volume_effect,
       coalesce(sum((p.revenue::DOUBLE / p.units - old.revenue::DOUBLE / old.units) * p.units), 0) AS price_effect
FROM p FULL JOIN old USING (month, product)
GROUP BY 1 HAVING count(p.product) > 0 AND count(old.product) > 0
"""
