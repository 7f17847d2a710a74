"""Date and time column functions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(text: Column) -> Column:
    """Text that is exactly ``yyyy-MM-dd`` and a real calendar date, else NULL.

    Unpadded parts, other separators, trailing times and impossible days such
    as 2023-02-30 all give NULL; nothing raises under ANSI mode.
    """
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def strict_trimmed_date(text: Column) -> Column:
    """``strict_date`` of the text with surrounding blanks removed."""
    return strict_date(F.trim(text))


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def landing_day(ts: Column) -> Column:
    """The calendar day (UTC) of a landing timestamp."""
    return F.to_date(ts)


def timestamp_text(ts, fmt: str = "yyyyMMddHHmmss") -> Column:
    col = ts if isinstance(ts, Column) else F.lit(ts)
    return F.date_format(col, fmt)
