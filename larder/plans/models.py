"""Predictive and segmentation jobs over the current order lines.

All fitting runs in Spark ML (distributed gradient steps over partitions) or
as aggregations; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.functions.dates import month_start
from larder.operators.dedupe import latest_per_key
from larder.plans.orders import current_lines
from larder.plans.validation import accepted_rows
from larder.sources.tables import read_table


NUMERIC = ["discount", "deep_discount", "log_quantity", "bulk", "log_price", "no_product"]


def _return_features(spark: SparkSession, folder: str) -> DataFrame:
    lines = current_lines(spark, folder)
    products = latest_per_key(read_table(spark, folder, "product"), ["product_number"]).select(
        F.col("product_number").alias("PRODUCT_NUMBER"), "product_color_code", "product_size_code",
        "product_brand_code", "production_cost")
    returned = (accepted_rows(spark, folder, "returned_item").select(
        F.col("order_detail_code").alias("ORDER_DETAIL_CODE")).distinct().withColumn("label", F.lit(1.0)))
    df = lines.join(products, "PRODUCT_NUMBER", "left").join(returned, "ORDER_DETAIL_CODE", "left")
    discount = F.coalesce(F.lit(1.0) - F.col("UNIT_SALE_PRICE").cast("double") / F.col("UNIT_PRICE").cast("double"),
                          F.lit(0.0))
    q = F.col("QUANTITY").cast("double")
    return df.select(
        "ORDER_DETAIL_CODE", "ORDER_NUMBER", F.coalesce("label", F.lit(0.0)).alias("label"),
        discount.alias("discount"), (discount >= 0.2).cast("double").alias("deep_discount"),
        F.log1p(q).alias("log_quantity"), (q >= 16).cast("double").alias("bulk"),
        F.log1p(F.col("UNIT_PRICE").cast("double")).alias("log_price"),
        F.coalesce(F.col("product_color_code"), F.lit(-1)).alias("color"),
        F.coalesce(F.col("product_size_code"), F.lit(-1)).alias("size"),
        F.coalesce(F.col("ORDER_METHOD_CODE"), F.lit(-1)).alias("method"),
        F.col("product_color_code").isNull().cast("double").alias("no_product"))


def return_risk_model(spark: SparkSession, folder: str, holdout_modulus: int = 5) -> DataFrame:
    """Chance that an order line is returned, fitted on most lines and scored on held-out lines.

    Lines whose order detail code is divisible by ``holdout_modulus`` are never
    used for fitting.  Features: discount depth, quantity, price, product
    colour and size, order method.
    """
    df = _return_features(spark, folder)
    held = (F.col("ORDER_DETAIL_CODE") % holdout_modulus) == 0
    train, test = df.where(~held), df.where(held)
    cats = ["color", "size", "method"]
    # Category codes may be negative placeholders; shift them to indexes.
    shift = {c: F.col(c) + 1 for c in cats}
    train = train.withColumns({f"{c}_i": F.greatest(shift[c], F.lit(0)).cast("double") for c in cats})
    test = test.withColumns({f"{c}_i": F.greatest(shift[c], F.lit(0)).cast("double") for c in cats})
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_v" for c in cats], outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.001, labelCol="label", featuresCol="features")
    model = Pipeline(stages=[encoder, assembler, lr]).fit(train)
    # Scoring is plain arithmetic on the coefficients, so the result carries no fitted model.
    fitted, weights = model.stages[-1], list(map(float, model.stages[-1].coefficients))
    score = F.lit(float(fitted.intercept))
    for name, weight in zip(NUMERIC, weights):
        score = score + F.col(name) * F.lit(weight)
    start = len(NUMERIC)
    for name, size in zip(cats, model.stages[0].categorySizes):
        own = F.array(*map(F.lit, weights[start:start + size]))
        score = score + F.coalesce(F.get(own, F.col(f"{name}_i").cast("int")), F.lit(0.0))
        start += size
    return test.select("ORDER_DETAIL_CODE", "ORDER_NUMBER", (1 / (1 + F.exp(-score))).alias("return_probability"))


def return_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out labels, for judging the model."""
    return _return_features(spark, folder).select("ORDER_DETAIL_CODE", "ORDER_NUMBER", "label")


def demand_forecast(spark: SparkSession, folder: str, horizon: int = 3) -> DataFrame:
    """Units per product for each of the ``horizon`` months after the last order month.

    The forecast blends the same month a year earlier with the average of
    the last three months (missing months count as zero), and compares the
    quarter's total with the latest reported stock to suggest a reorder.
    """
    lines = current_lines(spark, folder).where(F.col("ORDER_DATE").isNotNull() & F.col("PRODUCT_NUMBER").isNotNull())
    monthly = lines.groupBy(F.col("PRODUCT_NUMBER").alias("product_number"),
                            month_start(F.col("ORDER_DATE")).alias("month")).agg(
        F.sum("QUANTITY").cast("double").alias("units"))
    last = monthly.agg(F.max("month").alias("last_month"))
    steps = last.select("last_month", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    with_last = monthly.crossJoin(F.broadcast(last))
    recent = (with_last.where(F.col("month") > F.add_months("last_month", -3))
              .groupBy("product_number").agg((F.sum("units") / 3.0).alias("recent_avg")))
    products = monthly.select("product_number").distinct()
    grid = products.crossJoin(F.broadcast(steps)).select(
        "product_number", F.add_months("last_month", F.col("step")).alias("forecast_month"))
    seasonal = monthly.select("product_number", F.add_months("month", 12).alias("forecast_month"),
                              F.col("units").alias("last_year_units"))
    fc = (grid.join(recent, "product_number", "left").join(seasonal, ["product_number", "forecast_month"], "left")
          .select("product_number", "forecast_month",
                  F.coalesce("recent_avg", F.lit(0.0)).alias("recent_avg"),
                  F.coalesce("last_year_units", F.lit(0.0)).alias("last_year_units")))
    fc = fc.withColumn("forecast_units", F.round(0.5 * F.col("recent_avg") + 0.5 * F.col("last_year_units"), 1))
    inv = accepted_rows(spark, folder, "inventory_levels").where(F.col("inventory_month").isNotNull())
    latest_inv = (inv.withColumn("_ym", F.col("inventory_year") * 100 + F.col("inventory_month"))
                  .groupBy("product_number", "branch_code").agg(
                      F.max(F.struct("_ym", "data_date", "closing_inventory")).alias("_l"))
                  .groupBy("product_number").agg(F.sum("_l.closing_inventory").cast("double").alias("stock")))
    quarter = fc.groupBy("product_number").agg(F.sum("forecast_units").alias("quarter_units"))
    return (fc.join(quarter, "product_number").join(latest_inv, "product_number", "left")
            .select("product_number", "forecast_month", "forecast_units", "quarter_units",
                    F.coalesce("stock", F.lit(0.0)).alias("stock_on_hand"),
                    F.greatest(F.col("quarter_units") - F.coalesce("stock", F.lit(0.0)), F.lit(0.0))
                    .alias("suggested_order")))


def retailer_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Segments of retailers by ordering recency, frequency, value and discount habit.

    Each measure is scored 1-5 against quintile cut points taken by one
    approximate-percentile aggregate over all retailers, so no global sort
    is needed.
    """
    lines = current_lines(spark, folder).where(F.col("ORDER_DATE").isNotNull())
    per = lines.groupBy(F.col("RETAILER_SITE_CODE").alias("retailer_site_code")).agg(
        F.max("ORDER_DATE").alias("last_order"), F.countDistinct("ORDER_NUMBER").alias("orders"),
        F.sum(F.col("QUANTITY") * F.col("UNIT_SALE_PRICE")).cast("double").alias("revenue"),
        F.sum(F.col("QUANTITY") * F.col("UNIT_PRICE")).cast("double").alias("_list"))
    ref = per.agg(F.max("last_order").alias("_ref"))
    per = per.crossJoin(F.broadcast(ref)).select(
        "retailer_site_code", F.datediff("_ref", "last_order").alias("recency_days"), "orders", "revenue",
        (F.lit(1.0) - F.col("revenue") / F.col("_list")).alias("avg_discount"))
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = per.agg(*[F.percentile_approx(c, probs, 1000).alias(f"_{c}")
                     for c in ("recency_days", "orders", "revenue", "avg_discount")])
    scored = per.crossJoin(F.broadcast(cuts))

    def score(c, reverse=False):
        above = sum((F.col(c) > F.col(f"_{c}")[i]).cast("int") for i in range(4))
        return (F.lit(5) - above) if reverse else (F.lit(1) + above)

    scored = scored.select("retailer_site_code", "recency_days", "orders", "revenue", "avg_discount",
                           score("recency_days", reverse=True).alias("r_score"),
                           score("orders").alias("f_score"), score("revenue").alias("m_score"),
                           score("avg_discount").alias("d_score"))
    segment = (F.when((F.col("r_score") >= 4) & (F.col("f_score") >= 4) & (F.col("m_score") >= 4), "champions")
               .when((F.col("f_score") >= 4) & (F.col("r_score") >= 3), "loyal")
               .when((F.col("r_score") <= 2) & (F.col("f_score") >= 3), "at risk")
               .when(F.col("r_score") <= 2, "hibernating")
               .when((F.col("r_score") >= 4) & (F.col("f_score") <= 2), "new")
               .otherwise("regular"))
    return scored.withColumn("segment", segment).withColumn("discount_seeker", F.col("d_score") >= 5)
