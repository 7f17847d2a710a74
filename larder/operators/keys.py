"""Surrogate keys: consecutive integers in a given order, assigned without one global task.

``row_number()`` over an unpartitioned window sorts everything in one task.
Instead rows are bucketed by an order-preserving prefix of the ordering
(the leading column, plus the second column divided into fixed spans),
counted per bucket, and numbered within their bucket; each bucket's offset
is the running total of the bucket counts before it.  Only the bucket-count
table, one row per bucket, is ordered as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

DEFAULT_SPAN = 1 << 16


def _bucket_columns(order_cols: Sequence[str], span: int) -> list[Column]:
    buckets = [F.col(order_cols[0]).alias("_b0")]
    if len(order_cols) > 1:
        buckets.append(F.floor(F.col(order_cols[1]) / F.lit(span)).alias("_b1"))
    return buckets


def assign_sequence(df: DataFrame, order_cols: Sequence[str], start, out: str,
                    span: int = DEFAULT_SPAN, first: str | None = None) -> DataFrame:
    """Add ``out`` = start + 1, 2, ... in ascending order of ``order_cols``.

    ``start`` is a number or a one-row DataFrame with a column ``_start``.
    Order columns must not be NULL and must identify rows uniquely; the
    second one, when given, must be numeric.  Several rows may share their
    order columns, and then their number, if ``first`` is true for one of them.
    """
    order_cols = list(order_cols)
    bucketed = df.select("*", *_bucket_columns(order_cols, span))
    bucket_names = [c for c in ("_b0", "_b1") if c in bucketed.columns]
    counts = bucketed.groupBy(*bucket_names).agg((F.count_if(first) if first else F.count(F.lit(1))).alias("_bn"))
    # One row per bucket: the only globally ordered step.
    running = Window.orderBy(*bucket_names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*bucket_names, F.coalesce(F.sum("_bn").over(running), F.lit(0)).alias("_boff"))
    if isinstance(start, DataFrame):
        offsets = offsets.crossJoin(F.broadcast(start.select("_start")))
    else:
        offsets = offsets.withColumn("_start", F.lit(start).cast("bigint"))
    within = Window.partitionBy(*bucket_names).orderBy(*order_cols)
    numbered = bucketed.withColumn("_rn", (F.dense_rank() if first else F.row_number()).over(within))
    # The window has placed each bucket's rows together, so only the offsets move.
    joined = numbered.join(offsets, bucket_names)
    return joined.withColumn(out, (F.col("_start") + F.col("_boff") + F.col("_rn")).cast("bigint")).drop(
        *bucket_names, "_rn", "_boff", "_start", "_bn")


def max_key(df: DataFrame, key: str) -> DataFrame:
    """One row, ``_start`` = the highest key or 0 for an empty table."""
    return df.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias("_start"))
