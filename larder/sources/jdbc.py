"""Relational sources and sinks through Spark's JDBC data source.

Reads of whole tables are split into ``num_partitions`` ranges of a bounds
column, so each executor reads one slice; the bounds themselves are
computed inside the database with a pushed-down query.  Writes replace the
target table.  Connection options (URL, user, password, driver) are passed
by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def query_scan(spark: SparkSession, url: str, query: str, options: dict | None = None) -> DataFrame:
    """Run ``query`` in the database and read its result."""
    return spark.read.format("jdbc").options(url=url, query=query, **(options or {})).load()


def key_bounds(spark: SparkSession, url: str, table: str, column: str, options: dict | None = None):
    """(min, max) of ``column``, computed by the database."""
    row = query_scan(spark, url, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}", options).first()
    return row[0], row[1]


def table_scan(spark: SparkSession, url: str, table: str, bounds_column: str | None = None,
               num_partitions: int = 64, options: dict | None = None) -> DataFrame:
    """Read a whole table, in parallel ranges of ``bounds_column`` when given."""
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **(options or {}))
    if bounds_column is not None:
        lo, hi = key_bounds(spark, url, table, bounds_column, options)
        if lo is not None and hi is not None and hi > lo:
            reader = reader.options(partitionColumn=bounds_column, lowerBound=str(lo), upperBound=str(hi),
                                    numPartitions=str(num_partitions))
    return reader.load()


def replace_table(df: DataFrame, url: str, table: str, options: dict | None = None,
                  batch_size: int = 10_000) -> None:
    """Replace ``table`` with the rows of ``df`` (truncating keeps the table's declared types)."""
    (df.write.format("jdbc").mode("overwrite")
     .options(url=url, dbtable=table, truncate="true", batchsize=str(batch_size), **(options or {})).save())
