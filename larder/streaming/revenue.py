"""Monthly revenue kept current as order lines and headers land.

Spark's state store holds, per order number, its accepted line versions and its
newest accepted header.  Each batch writes what the orders it touched now come
to, and ``monthly_revenue`` counts every order as the last batch left it.  So a
correction replaces the earlier figure instead of adding to it.  A batch that is
replayed overwrites its own folder.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions.dates import month_start, strict_trimmed_date
from larder.operators import quality
from larder.plans.catalogue import rules_for
from larder.streaming.landing import _batch_dir

# Each line's or header's newest row is the greatest by these fields; later ones only break ties.
LINE_FIELDS = ("order_detail_code", "data_date", "product_number", "quantity", "unit_cost", "unit_price", "unit_sale_price")
HEADER_FIELDS = ("data_date", "retailer_name", "retailer_site_code", "order_date")
MONEY = "decimal(38,2)"
ORDER_SCHEMA = f"order_number long, month date, lines long, revenue {MONEY}, batch long"

# State on local disk instead of the executors' heap, so that it may outgrow their memory.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    """Session settings for the queries started within; the session has its own back afterwards."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _newest_lines(versions: Column) -> Column:
    """Of sorted line versions, the last one of each line."""
    following = F.slice(versions, 2, F.size(versions))
    pairs = F.zip_with(versions, following, lambda line, after: F.when(
        after.isNull() | (line["order_detail_code"] != after["order_detail_code"]), line))
    return F.filter(pairs, lambda line: line.isNotNull())


def order_revenue(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Per order with a header: its month, the number of its current lines and their revenue."""
    lines = quality.accepted(lines, rules_for("ORDER_DETAILS")).select("order_number", F.struct(*LINE_FIELDS).alias("line"))
    headers = quality.accepted(headers, rules_for("ORDER_HEADER")).select("order_number", F.struct(*HEADER_FIELDS).alias("header"))
    orders = lines.unionByName(headers, allowMissingColumns=True).groupBy("order_number").agg(
        F.max("header").alias("header"), F.sort_array(F.collect_set("line")).alias("versions"))
    current = orders.where("header is not null").select(
        "order_number", month_start(strict_trimmed_date(F.col("header.order_date"))).alias("month"),
        _newest_lines(F.col("versions")).alias("current"))
    value = lambda line: (line["quantity"] * line["unit_sale_price"]).cast(MONEY)
    return current.select("order_number", "month", F.size("current").cast("long").alias("lines"), F.aggregate(
        "current", F.lit(0).cast(MONEY), lambda total, line: (total + value(line)).cast(MONEY)).alias("revenue"))


def revenue_stream(lines: DataFrame, headers: DataFrame, out_root: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Keep the month, lines and revenue of every order up to date with each batch of landed lines and headers."""
    def handle(batch: DataFrame, batch_id: int):
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            _batch_dir(f"{out_root}/orders", batch_id))

    writer = order_revenue(lines, headers).writeStream.option("checkpointLocation", checkpoint).outputMode("update").foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with _settings(lines.sparkSession, STATE_STORE):
        return writer.start()


def monthly_revenue(spark: SparkSession, out_root: str) -> DataFrame:
    """Current revenue per month with lines, each order as the last batch that touched it left it."""
    orders = spark.read.option("recursiveFileLookup", "true").schema(ORDER_SCHEMA).parquet(f"{out_root}/orders")
    newest = orders.groupBy("order_number").agg(*[F.max_by(c, "batch").alias(c) for c in ("month", "lines", "revenue")])
    return newest.where("month is not null and lines > 0").groupBy("month").agg(F.sum("revenue").cast(MONEY).alias("revenue"))
