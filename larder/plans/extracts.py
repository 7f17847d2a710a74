"""Extracting source tables to timestamped CSV snapshots.

Each extracted table is written as a fully quoted CSV snapshot named
``<TABLE>_<yyyyMMddHHmmss>.csv`` with its row count and the bounds of its
bounds column, gathered by an observation while writing.  Each part of a
snapshot holds one range of the bounds column, and the parts are written in
parallel.  Tables come from any reader: Parquet folders here, or
``larder.sources.jdbc.table_scan``, which asks a database for such ranges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from larder.session import run_folder
from larder.sinks.csv_files import write_csv
from larder.sources.tables import read_table

# Extracted tables and the column whose bounds split their reads.
EXTRACT_LIST = (
    ("ORDER_HEADER", "order_number"),
    ("PRODUCT", "product_number"),
    ("ORDER_DETAILS", "order_detail_code"),
    ("RETURNED_ITEM", "return_code"),
    ("INVENTORY_LEVELS", "product_number"),
)

DEFAULT_EXTRACT_TIME = dt.datetime(2025, 4, 1, 0, 0, 0)


def extract_table(df: DataFrame, table: str, bounds_column: str, extract_time: dt.datetime,
                  out_root: str) -> tuple:
    """Write one snapshot; return (table, snapshot name, rows, min bound, max bound)."""
    name = f"{table}_{extract_time.strftime('%Y%m%d%H%M%S')}.csv"
    obs = Observation(f"extract_{table}")
    # The row hash cuts a value that many rows share into several ranges.
    ranges = df.repartitionByRange(F.asc_nulls_last(bounds_column), F.xxhash64(*df.columns))
    write_csv(ranges.observe(obs, F.count(F.lit(1)).alias("n"), F.min(bounds_column).alias("lo"),
                             F.max(bounds_column).alias("hi")), f"{out_root}/{name}")
    got = obs.get
    return table, name, got["n"], got["lo"], got["hi"]


def extract_tables(spark: SparkSession, folder: str, extract_time: dt.datetime = DEFAULT_EXTRACT_TIME,
                   out_root: str | None = None) -> DataFrame:
    """Snapshot every extracted table; one row per table with its count and key bounds."""
    out_root = out_root or run_folder(spark, "extract_tables")
    rows = [extract_table(read_table(spark, folder, t.lower()), t, col, extract_time, out_root)
            for t, col in EXTRACT_LIST]
    return spark.createDataFrame(rows, "table_name string, snapshot_name string, row_count bigint, "
                                       "min_bound bigint, max_bound bigint")


EXTRACT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{t}_20250401000000.csv' AS snapshot_name, count(*) AS row_count, "
    f"min({c}) AS min_bound, max({c}) AS max_bound FROM {t.lower()}" for t, c in EXTRACT_LIST)
