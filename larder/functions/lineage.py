"""Lineage columns stamped on every landed row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

# Source tags of the landing layers.
DATABASE_SOURCE = "Internal_DB"
FILE_SOURCE = "LKP FILE"


def stamp_lineage(df: DataFrame, source_id: str, load_ts: dt.datetime) -> DataFrame:
    """Append ``SOURCE_ID`` and the UTC load time ``DATA_DATE``, both constant for the run."""
    return df.withColumns({"SOURCE_ID": F.lit(source_id), "DATA_DATE": F.lit(load_ts).cast("timestamp")})


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, as one union of global counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
