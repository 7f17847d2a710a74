"""Releasing several tables as one consistent set.

All tables of a release are written to a new folder.  Only when the last one is
complete does a row in the ledger name that folder, and readers take every table
from the release that the ledger names.  So nobody sees tables of two releases
together, and a build that fails leaves the release before it as it was.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.sinks.publish import path_exists

RELEASE_SCHEMA = "release bigint, path string, tables array<string>, released_at timestamp"


def latest_release(spark: SparkSession, root: str):
    """The ledger row of the newest release, or None."""
    ledger = f"{root}/releases"
    if not path_exists(spark, ledger):
        return None
    return spark.read.schema(RELEASE_SCHEMA).parquet(ledger).orderBy(F.desc("release")).first()


def read_release(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every table of the newest release by name; empty before the first one."""
    newest = latest_release(spark, root)
    return {} if newest is None else {name: spark.read.parquet(f"{newest.path}/{name}") for name in newest.tables}


def release_tables(spark: SparkSession, root: str,
                   builders: Mapping[str, Callable[[dict[str, DataFrame]], DataFrame]]) -> int:
    """Build and release the tables in the order given; each builder gets the tables written before its own."""
    newest = latest_release(spark, root)
    number = 1 if newest is None else newest.release + 1
    path, written = f"{root}/tables/{number:08d}-{uuid.uuid4().hex[:12]}", {}
    for name, build in builders.items():
        build(dict(written)).write.parquet(f"{path}/{name}")
        written[name] = spark.read.parquet(f"{path}/{name}")
    released = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(number, path, list(written), released)], RELEASE_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root}/releases")
    return number
