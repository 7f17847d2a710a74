"""Join helpers that decide broadcasting from a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Lookups up to this many rows are broadcast; larger ones are shuffled.
BROADCAST_ROW_LIMIT = 2_000_000


def small_enough(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows.

    Counts at most ``limit + 1`` rows, so the check stays cheap for large inputs.
    """
    return df.limit(limit + 1).count() <= limit


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "left",
                limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a fact-like frame to a lookup, broadcasting the lookup when its size is checked.

    A lookup over the limit falls back to a shuffle join; adaptive execution
    then splits skewed keys.
    """
    if small_enough(small, limit):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
