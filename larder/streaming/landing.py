"""Structured Streaming over landing feeds.

Every job here is exactly-once under restarts: Spark's checkpoint fixes the
content of each micro-batch, and each batch writes only to folders named
after its batch id, overwriting them, so a batch replayed after a stop
replaces its own output instead of adding to it.  Loads that must see whole
landing days buffer the landed rows and apply a day only once a later day has
arrived on every input (or the input has ended), through the same ledger-
protected load jobs as the batch warehouse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from larder.operators import quality
from larder.plans import dimensions as dims
from larder.plans.catalogue import rules_for
from larder.plans.loads import Warehouse, run_order_load, run_scd1_load


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/b{batch_id:010d}"


def _start(stream: DataFrame, checkpoint: str, handler, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- order line validation ------------------------------------------------------


def validate_lines_stream(lines: DataFrame, out_root: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Tag landing order lines by the rule catalogue as they arrive.

    Per batch: accepted rows go to ``staging``, rejects with their reason to
    ``rejected``, and the batch's (landing day, outcome) counts to
    ``counts``; ``running_counts`` adds the batch counts up.
    """
    rules = rules_for("ORDER_DETAILS")

    def handle(batch: DataFrame, batch_id: int):
        tagged = quality.tag_rows(batch, rules).persist()
        try:
            good, bad = quality.split_tagged(tagged)
            good.write.mode("overwrite").parquet(_batch_dir(f"{out_root}/staging", batch_id))
            bad.write.mode("overwrite").parquet(_batch_dir(f"{out_root}/rejected", batch_id))
            quality.outcome_counts(tagged, [F.to_date("data_date").alias("landing_day")]).coalesce(1).write.mode(
                "overwrite").parquet(_batch_dir(f"{out_root}/counts", batch_id))
        finally:
            tagged.unpersist()

    return _start(lines, checkpoint, handle, available_now)


def running_counts(spark: SparkSession, out_root: str) -> DataFrame:
    counts = spark.read.option("recursiveFileLookup", "true").parquet(f"{out_root}/counts")
    return counts.groupBy("landing_day", "outcome").agg(F.sum("row_count").cast("bigint").alias("row_count"))


# --- exact repeats ------------------------------------------------------------------


def dedupe_stream(rows: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each distinct row once, however late it or its repeats arrive.

    Repeats of a row share its landing time, so a batch is compared with the
    stored rows of its own landing days only.  ``deduped_rows`` reads the result.
    """
    stored_schema = StructType([*rows.schema, StructField("batch", LongType()), StructField("landing_day", DateType())])

    def handle(batch: DataFrame, batch_id: int):
        from larder.sinks.publish import path_exists
        batch = batch.persist()
        try:
            new = batch.distinct()
            if path_exists(rows.sparkSession, out_path):
                days = [r[0] for r in batch.select(F.to_date("data_date")).distinct().collect()]
                same_day = F.col("landing_day").isin([d for d in days if d is not None])
                if None in days:
                    same_day = same_day | F.col("landing_day").isNull()
                stored = rows.sparkSession.read.schema(stored_schema).parquet(out_path)
                new = new.subtract(stored.where(same_day & (F.col("batch") != batch_id)).select(*batch.columns))
            (new.withColumn("landing_day", F.to_date("data_date")).write.mode("overwrite")
             .partitionBy("landing_day").parquet(f"{out_path}/batch={batch_id}"))
        finally:
            batch.unpersist()

    return _start(rows, checkpoint, handle, available_now)


def deduped_rows(spark: SparkSession, out_path: str, schema: StructType | str) -> DataFrame:
    """All rows that ``dedupe_stream`` has passed."""
    return spark.read.option("recursiveFileLookup", "true").schema(schema).parquet(out_path)


# --- dimensions fed by streams ---------------------------------------------------------


def _land(batch: DataFrame, landed_root: str, table: str, batch_id: int) -> None:
    """Write a batch's rows and, beside them, the latest landing day it holds.

    The per-batch progress rows are tiny, so finding how far a table has
    landed never rescans the landed rows.
    """
    batch = batch.persist()
    try:
        batch.write.mode("overwrite").parquet(_batch_dir(f"{landed_root}/{table}.parquet", batch_id))
        (batch.agg(F.max(F.to_date("data_date")).alias("last_day")).coalesce(1).write.mode("overwrite")
         .parquet(_batch_dir(f"{landed_root}/_progress/{table}", batch_id)))
    finally:
        batch.unpersist()


def _max_day(spark: SparkSession, landed_root: str, table: str):
    from larder.sinks.publish import path_exists
    path = f"{landed_root}/_progress/{table}"
    if not path_exists(spark, path):
        return None
    return (spark.read.option("recursiveFileLookup", "true").schema("last_day date").parquet(path)
            .agg(F.max("last_day")).first()[0])


def retailer_stream(rows: DataFrame, wh: Warehouse, landed_root: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Apply retailer file rows to the retailer dimension, one landing day per load.

    A day is applied once a later day has landed; ``flush_retailer`` applies
    what is left when the input ends.
    """
    spark = rows.sparkSession

    def handle(batch: DataFrame, batch_id: int):
        _land(batch, landed_root, "retailer", batch_id)
        last = _max_day(spark, landed_root, "retailer")
        if last is not None:
            apply_retailer_days(spark, wh, landed_root, last - dt.timedelta(days=1))

    return _start(rows, checkpoint, handle, available_now)


def apply_retailer_days(spark: SparkSession, wh: Warehouse, landed_root: str, upto: dt.date | None) -> None:
    events = dims.retailer_events(spark, landed_root)
    if upto is not None:
        events = events.where(F.col(dims.DAY) <= F.lit(upto))
    run_scd1_load(spark, wh, dims.RETAILER, "RETAILER", events)


def flush_retailer(spark: SparkSession, wh: Warehouse, landed_root: str) -> None:
    apply_retailer_days(spark, wh, landed_root, None)


LINE_COLUMNS = ("order_detail_code", "order_number", "product_number", "quantity", "unit_cost", "unit_price",
                "unit_sale_price", "ship_date")
HEADER_COLUMNS = ("retailer_name", "retailer_site_code", "order_date", "order_close_date", "branch_code",
                  "order_method_code")


def tagged_union(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Order lines and headers as one stream: ``_kind`` 'L' or 'H', the other side's columns NULL."""
    return (lines.withColumn("_kind", F.lit("L"))
            .unionByName(headers.withColumn("_kind", F.lit("H")), allowMissingColumns=True))


def order_dimension_stream(lines: DataFrame, headers: DataFrame, wh: Warehouse, landed_root: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the order dimension from the landing streams of lines and headers.

    The warehouse table must already be in ``landed_root``.  A landing day is
    loaded once both streams have moved past it; ``flush_orders`` loads the
    rest when the inputs end.
    """
    spark = lines.sparkSession
    line_cols = lines.columns
    header_cols = headers.columns

    def handle(batch: DataFrame, batch_id: int):
        batch = batch.persist()
        try:
            _land(batch.where(F.col("_kind") == "L").select(*line_cols), landed_root, "order_details", batch_id)
            _land(batch.where(F.col("_kind") == "H").select(*header_cols), landed_root, "order_header", batch_id)
        finally:
            batch.unpersist()
        a, b = _max_day(spark, landed_root, "order_details"), _max_day(spark, landed_root, "order_header")
        if a is not None and b is not None:
            run_order_load(spark, wh, landed_root, batch="all", upto=min(a, b) - dt.timedelta(days=1))

    return _start(tagged_union(lines, headers), checkpoint, handle, available_now)


def flush_orders(spark: SparkSession, wh: Warehouse, landed_root: str) -> None:
    run_order_load(spark, wh, landed_root, batch="all")
