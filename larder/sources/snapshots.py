"""Reading landed CSV snapshots back by entity.

Snapshots are folders named ``<ENTITY>_<yyyyMMddHHmmss>[_<yyyyMMddHHmmss>...].csv``
(landing may add its own time to an extracted name) inside a raw-zone folder,
written by ``larder.sinks.csv_files``.  Where several files share a name, all
but the first have a number before ``.csv``.  The entity is matched exactly, so
``PRODUCT`` never picks up ``PRODUCT_NAME_LOOKUP`` snapshots, and jobs read
the latest snapshot unless they ask for all of them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from larder.sinks.csv_files import read_csv

_SNAPSHOT = re.compile(r"^(.+?)((?:_[0-9]{14})+)(?:\.[0-9]+)?\.csv$")


def list_snapshots(spark: SparkSession, root: str, entity: str) -> list[tuple[str, str]]:
    """(snapshot time, path) of every snapshot of ``entity`` under ``root``, oldest first."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    out = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        m = _SNAPSHOT.match(name)
        if m and m.group(1) == entity:
            out.append((m.group(2).split("_")[-1], status.getPath().toString()))
    return sorted(out)


def read_snapshots(spark: SparkSession, root: str, entity: str, schema, latest_only: bool = True) -> DataFrame:
    """Rows of the entity's latest snapshot (or of all its snapshots), read with the shared dialect."""
    snaps = list_snapshots(spark, root, entity)
    if not snaps:
        return spark.createDataFrame([], schema)
    paths = [path for time, path in snaps if time == snaps[-1][0] or not latest_only]
    return read_csv(spark, paths, schema)
