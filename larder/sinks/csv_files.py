"""CSV snapshots in one shared dialect.

Writer and reader use the same options: comma separated, header line, every
value quoted, '"' escaped by doubling.  A NULL and an empty string are both
written as an empty quoted value and read back as NULL.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F

CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "quoteAll": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# A record may hold line breaks, so a file is read by one task; this keeps files small.
RECORDS_A_FILE = 500_000


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    writer = df.write.mode(mode).options(**CSV_OPTIONS).option("maxRecordsPerFile", RECORDS_A_FILE)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path, schema) -> DataFrame:
    """Read snapshots back; values may hold line breaks, so records are read across lines."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)


def write_snapshots(rows: DataFrame, files: DataFrame, columns: list, out_root: str) -> None:
    """Write each file's rows as its own snapshot folder ``<out_root>/<snapshot_name>``.

    ``files`` lists every file to land by ``file_id`` with its ``snapshot_name``
    and ``record_count``, and ``rows`` carries ``file_id``; a file without data
    records still gets a snapshot holding its header.  Snapshots are written
    aside and moved to their names once complete.  One that is there already
    stays as it is: delivered files do not change, so landing them again under
    the same names adds nothing.
    """
    spark, staged = rows.sparkSession, f"{out_root}/_staged-{uuid.uuid4().hex}"
    picked = [F.col(f"`{c}`") for c in columns]
    (rows.join(files.select("file_id", "snapshot_name"), "file_id").select(*picked, "snapshot_name")
     .write.options(**CSV_OPTIONS).partitionBy("snapshot_name").csv(staged))
    for row in files.where(F.col("record_count") == 0).select("snapshot_name").collect():
        spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns)).coalesce(1).write.options(
            **CSV_OPTIONS).csv(f"{staged}/snapshot_name={row.snapshot_name}")
    _move_partitions(spark, staged, out_root)


def _move_partitions(spark: SparkSession, staged: str, out_root: str) -> None:
    """Move the partition folders of ``staged`` to ``out_root``, named by their values alone; remove ``staged``."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    source = new_path(staged)
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(source):
        _, partition, value = status.getPath().getName().partition("=")
        target = new_path(f"{out_root}/{unquote(value)}")
        if partition and not fs.exists(target) and not fs.rename(status.getPath(), target):
            raise OSError(f"cannot move a snapshot to {target}")
    fs.delete(source, True)
