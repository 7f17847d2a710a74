"""Delivered text files: parsing, inventory and landing to the raw zone.

Landing converts each delivered file to a comma-separated, fully quoted CSV
snapshot named ``<text before the first dot>_<load time>.csv`` and stamps
every row with ``SOURCE_ID`` and ``DATA_DATE``.  Where files of one run share
that name, the second and later ones, by file name, are numbered: ``.2.csv``.
One Spark job writes all snapshots of one header layout, each to its own folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from larder.functions.dates import strict_date, timestamp_text
from larder.functions.lineage import DATABASE_SOURCE, FILE_SOURCE, stamp_lineage
from larder.functions.text import snapshot_name
from larder.session import checkpoint_root, run_folder
from larder.sinks.csv_files import write_snapshots
from larder.sources import landing
from larder.sources.tables import read_table

# Default load time of a landing run over the delivered data.
DEFAULT_LOAD_TIME = dt.datetime(2025, 4, 1, 0, 0, 0)

# Lookup files converted by the flat-file landing, with their delimiters.
FLAT_FILE_CONFIG = {"WAREHOUSE": "|", "RETAILER": ";", "PRODUCT_NAME_LOOKUP": "\t"}

# Columns of a BRANCH export, matched by header name.
BRANCH_COLUMNS = ("BRANCH_CODE", "ADDRESS1", "ADDRESS1_MB", "ADDRESS2", "ADDRESS2_MB", "CITY", "CITY_MB",
                  "PROV_STATE", "PROV_STATE_MB", "POSTAL_ZONE", "COUNTRY_CODE", "ORGANIZATION_CODE",
                  "WAREHOUSE_BRANCH_CODE")


def parse_delimited_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered file as (file, record number, column name, value) rows."""
    return landing.fields_long(read_table(spark, folder, "landing_lines"))


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered file with its entity, snapshot time, sizes and whether it is the latest."""
    lines = read_table(spark, folder, "landing_lines")
    per_file = lines.groupBy("file_id", "file_name").agg(F.countDistinct("line_number").alias("line_count"))
    recs = (landing.tagged_lines(lines).groupBy("file_id")
            .agg(F.greatest(F.max("record_id") - 1, F.lit(0)).cast("bigint").alias("record_count")))
    out = per_file.join(recs, "file_id", "left").select(
        "file_id", "file_name", landing.entity_of(F.col("file_name")).alias("entity"),
        landing.snapshot_ts_of(F.col("file_name")).alias("snapshot_ts"),
        landing.extension_of(F.col("file_name")).alias("extension"), "line_count", "record_count")
    # One row per file: a small table, windowed by entity.
    latest = F.max("snapshot_ts").over(Window.partitionBy("entity"))
    return out.withColumn("is_latest", F.coalesce(F.col("snapshot_ts") == latest, F.lit(False)))


def profile_delivered_columns(spark: SparkSession, folder: str) -> DataFrame:
    """What every column of each delivered entity holds, and the type that reads it without loss.

    Records are parsed once and stored.  Equal values of a column are counted
    together before anything looks at them, so a common value costs no more than a rare one.
    """
    stored = f"{run_folder(spark, 'profile_delivered_columns')}/records"
    landing.records(read_table(spark, folder, "landing_lines")).write.parquet(stored)
    recs, column = spark.read.parquet(stored), ["entity", "column_name"]
    per_file = recs.groupBy("file_id", "entity").agg(
        F.max(F.when(F.col("record_id") == 1, F.col("fields"))).alias("header"), F.count_if(F.col("record_id") > 1).alias("records"))
    sizes = per_file.select("entity", "records", F.explode(F.array_distinct("header")).alias("column_name")).groupBy(*column).agg(
        F.count("*").alias("files"), F.sum("records").alias("records"))
    value = F.col("value")
    values = landing.named_fields(recs).where(value.isNotNull()).groupBy(*column, "value").agg(F.count("*").alias("times"))
    same = lambda typed: F.coalesce(typed.cast("string") == value, F.lit(False))
    found = values.groupBy(*column).agg(
        F.sum("times").alias("filled"), F.count("*").alias("distinct_values"), F.max(F.length("value")).alias("max_length"),
        F.every(same(value.try_cast("bigint"))).alias("whole"), F.every(same(strict_date(value))).alias("dates"))
    proposed = F.when(F.col("filled").isNull(), "unknown").when(F.col("whole"), "bigint").when(F.col("dates"), "date").otherwise("string")
    return sizes.join(found, column, "left").select(
        *column, "files", "records", F.coalesce("filled", F.lit(0)).alias("filled"),
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"), "max_length", proposed.alias("proposed_type"))


def _file_summary(lines: DataFrame, config: dict, load_time: dt.datetime) -> DataFrame:
    """One row per configured file with its snapshot's name and its numbers of records and columns, parsed once."""
    checkpoint_root(lines.sparkSession)
    files = landing.records(lines, config).groupBy("file_id", "file_name", "entity").agg(
        (F.count(F.lit(1)) - 1).cast("bigint").alias("record_count"),
        F.max(F.when(F.col("record_id") == 1, F.size("fields"))).cast("int").alias("column_count"))
    stamp = timestamp_text(F.lit(load_time).cast("timestamp"))
    files = files.withColumn("snapshot_name", snapshot_name(F.col("file_name"), stamp))
    number = F.row_number().over(Window.partitionBy("snapshot_name").orderBy("file_name", "file_id"))
    numbered = F.concat(F.regexp_replace("snapshot_name", "csv$", ""), F.col("_number"), F.lit(".csv"))
    return files.withColumn("_number", number).withColumn(
        "snapshot_name", F.when(F.col("_number") > 1, numbered).otherwise(F.col("snapshot_name"))).drop("_number").checkpoint()


def land_exports(spark: SparkSession, folder: str, load_time: dt.datetime = DEFAULT_LOAD_TIME,
                 out_root: str | None = None) -> DataFrame:
    """Land every BRANCH export: columns by header name, stamped 'Internal_DB' and the load time."""
    out_root = out_root or run_folder(spark, "land_exports")
    lines = read_table(spark, folder, "landing_lines")
    config = {"BRANCH": landing.DELIMITERS["BRANCH"]}
    long = landing.fields_long(lines, config)
    wide = (long.groupBy("file_id", "file_name", "record_number").pivot("column_name", list(BRANCH_COLUMNS))
            .agg(F.first("value")))
    for c in BRANCH_COLUMNS:
        if c not in wide.columns:
            wide = wide.withColumn(c, F.lit(None).cast("string"))
    landed = stamp_lineage(wide.select("file_id", "file_name", F.col("record_number").cast("int"), *BRANCH_COLUMNS),
                           DATABASE_SOURCE, load_time)
    files = _file_summary(lines, config, load_time)
    write_snapshots(landed, files, [*BRANCH_COLUMNS, "SOURCE_ID", "DATA_DATE"], out_root)
    return landed.drop("file_id")


def land_flat_files(spark: SparkSession, folder: str, load_time: dt.datetime = DEFAULT_LOAD_TIME,
                    config: dict | None = None, out_root: str | None = None,
                    only_files: DataFrame | None = None) -> DataFrame:
    """Convert each configured lookup file to a stamped CSV snapshot; other files are ignored.

    Returns one row per landed file: name, entity, snapshot name, data
    records and header columns.
    """
    config = config or FLAT_FILE_CONFIG
    out_root = out_root or run_folder(spark, "land_flat_files")
    lines = read_table(spark, folder, "landing_lines")
    if only_files is not None:
        lines = lines.join(only_files.select("file_id"), "file_id", "left_semi")
    files = _file_summary(lines, config, load_time)
    long = landing.fields_long(lines, config)
    # Files of one header layout share a schema; layouts are few, files many.
    headers = (landing.records(lines, config).where(F.col("record_id") == 1)
               .select("file_id", F.col("fields").alias("_header")))
    layouts = [r._header for r in headers.select("_header").distinct().collect()]
    for header in layouts:
        ids = headers.where(F.col("_header") == F.array(*[F.lit(h) for h in header])).select("file_id")
        rows = long.join(ids, "file_id", "left_semi")
        cols = [h for h in header]
        wide = (rows.groupBy("file_id", "file_name", "record_number").pivot("column_name", cols)
                .agg(F.first("value")))
        landed = stamp_lineage(wide, FILE_SOURCE, load_time)
        write_snapshots(landed, files.join(ids, "file_id", "left_semi"), cols + ["SOURCE_ID", "DATA_DATE"], out_root)
    return files.select("file_name", "entity", "snapshot_name", "record_count", "column_count")


LANDED_SCHEMA = ("file_id bigint, file_name string, entity string, snapshot_name string, record_count bigint, "
                 "column_count int, landed_at timestamp")


def land_new_flat_files(spark: SparkSession, folder: str, out_root: str, load_time: dt.datetime,
                        config: dict | None = None, before_record=None) -> int:
    """Land configured files not yet recorded as landed, then record them.

    The record of landed files is an append-only table under ``out_root``;
    files are recorded only after their snapshots are complete, so a run
    stopped part-way lands the rest next time and nothing twice.
    """
    config = config or FLAT_FILE_CONFIG
    record_path = f"{out_root}/landed_files"
    lines = read_table(spark, folder, "landing_lines")
    candidates = (lines.select("file_id", "file_name").distinct()
                  .where(landing.entity_of(F.col("file_name")).isin(list(config))))
    from larder.sinks.publish import path_exists
    if path_exists(spark, record_path):
        done = spark.read.schema(LANDED_SCHEMA).parquet(record_path).select("file_id")
        pending = candidates.join(done, "file_id", "left_anti")
    else:
        pending = candidates
    pending_rows = pending.collect()
    if not pending_rows:
        return 0
    pending_df = spark.createDataFrame([(r.file_id,) for r in pending_rows], "file_id bigint")
    stamp = load_time.strftime("%Y%m%d%H%M%S")
    summary = land_flat_files(spark, folder, load_time, config, f"{out_root}/snapshots/{stamp}",
                              only_files=pending_df)
    if before_record is not None:
        before_record()
    ids = read_table(spark, folder, "landing_lines").select("file_id", "file_name").distinct()
    (summary.join(ids, "file_name").select("file_id", "file_name", "entity", "snapshot_name", "record_count",
                                           "column_count", F.lit(load_time).cast("timestamp").alias("landed_at"))
     .coalesce(1).write.mode("append").parquet(record_path))
    return len(pending_rows)


class _Stop(RuntimeError):
    """Raised to simulate a run stopped part-way."""


def land_files_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Land files with a run stopped before recording, then restart; every file lands once."""
    out_root = run_folder(spark, "land_files_restart")

    def stop():
        raise _Stop("stopped after writing snapshots, before recording them")

    first = DEFAULT_LOAD_TIME
    try:
        land_new_flat_files(spark, folder, out_root, first, before_record=stop)
    except _Stop:
        pass
    land_new_flat_files(spark, folder, out_root, first + dt.timedelta(hours=1))
    land_new_flat_files(spark, folder, out_root, first + dt.timedelta(hours=2))
    return (spark.read.schema(LANDED_SCHEMA).parquet(f"{out_root}/landed_files")
            .select("file_name", "entity", "snapshot_name", "record_count", "column_count"))
