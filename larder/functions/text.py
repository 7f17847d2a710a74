"""Text column functions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(text, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def normalise_name(text: Column) -> Column:
    """Name compared without case or surrounding blanks."""
    return F.lower(strip_space(text))


def snapshot_name(file_name: Column, ts_text: Column) -> Column:
    """Text before the first dot, then ``_<timestamp>.csv``."""
    return F.concat(F.substring_index(file_name, ".", 1), F.lit("_"), ts_text, F.lit(".csv"))
