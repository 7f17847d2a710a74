"""Choosing one row per key and finding exact repeats.

Both are aggregations, so Spark combines map-side before the shuffle and a hot
key never moves more than one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str = "data_date",
                   cluster_by: Sequence[str] | None = None) -> DataFrame:
    """The row with the greatest ``order_col`` for each non-NULL key.

    Ties on ``order_col`` go to the greatest remaining column values, which
    makes the choice deterministic.  Rows with any NULL key are dropped.
    Column order is kept.  ``cluster_by``, a subset of the keys, hash-
    partitions the rows by those columns first: the aggregation then needs no
    shuffle of its own and a following join on ``cluster_by`` reuses the
    partitioning, one shuffle instead of two.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != order_col]
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    rows = df.where(cond)
    if cluster_by:
        rows = rows.repartition(*cluster_by)
    best = (rows
            .groupBy(*keys)
            .agg(F.max(F.struct(order_col, *others)).alias("_best")))
    return best.select(*keys, "_best.*").select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str = "data_date") -> DataFrame:
    """The row with the least ``order_col`` for each non-NULL key."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != order_col]
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    best = (df.where(cond)
            .groupBy(*keys)
            .agg(F.min(F.struct(order_col, *others)).alias("_best")))
    return best.select(*keys, "_best.*").select(*df.columns)


def surplus_repeats(df: DataFrame) -> DataFrame:
    """Rows present n times yield n - 1 copies: all rows minus one copy of each.

    Equal means equal in every column, NULL equal to NULL (grouping semantics),
    which is ``df.exceptAll(df.distinct())`` done as a single aggregation.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return (counted.withColumn("_copy", F.explode(F.sequence(F.lit(2), F.col("_n"))))
            .select(*cols))


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()
