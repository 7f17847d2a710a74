"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, float):
            out.append((1, round(x, 4)))
        elif isinstance(x, bool):
            out.append((2, int(x)))
        elif isinstance(x, int):
            out.append((1, float(x)))
        else:
            out.append((3, str(x)))
    return tuple(out)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)


def rows_of_duck(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_sort_key)


def assert_rows_equal(got, want):
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for a, b in zip(got, want):
        assert len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)), \
            f"row differs:\n  got  {a}\n  want {b}"


def assert_same(spark_df, con, sql):
    assert_rows_equal(rows_of_spark(spark_df), rows_of_duck(con, sql))
