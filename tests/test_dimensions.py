import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.operators import scd2
from larder.plans import dimensions as dims
from tests import brute
from tests.compare import assert_rows_equal, rows_of_spark
from tests.conftest import data_folder


def _rows(spark, folder, table):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{table}.parquet").collect()]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_order_replay_matches_day_by_day(spark, folder_name):
    folder = data_folder(folder_name)
    dim, counts = dims.replay_order(spark, folder)
    want, audit = brute.order_dimension(_rows(spark, folder, "order_details"), _rows(spark, folder, "order_header"),
                                        _rows(spark, folder, "warehouse"))
    cols = list(dims.OUTPUT_ORDER["ORDER"])
    assert_rows_equal(rows_of_spark(dim), sorted([tuple(_n(r[c]) for c in cols) for r in want],
                                                 key=_sort))
    got_counts = {r["_day"]: (r.ROWS_INSERTED, r.ROWS_UPDATED) for r in counts.collect()}
    for d, ins, upd in audit:
        assert got_counts.get(d, (0, 0)) == (ins, upd), d


def _n(v):
    import decimal
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort(row):
    from tests.compare import _sort_key
    return _sort_key(row)


def test_order_lines_are_placed_once(spark, sf0001):
    """Lines and headers move once each, to their order, on the way to the versions of the order dimension."""
    events = dims.order_events(spark, sf0001)
    rows = scd2._ordered_rows(dims.empty_order_dim(spark), events, dims.ORDER)
    plan = scd2._folded_versions(rows, dims.ORDER)._jdf.queryExecution().executedPlan().toString()
    assert plan.lower().count("exchange hashpartitioning(order_") == 2


def test_versions_are_found_in_one_sorted_pass(spark):
    """Once a key's rows are sorted, its versions need no further sort and no grouping."""
    spec, types = dims.ORDER, dims.empty_order_dim(spark).schema
    events = spark.range(3).select(
        *[F.col("id").alias(key) for key in spec.business_keys], F.lit(dt.date(2024, 1, 1)).alias("_day"),
        *[F.lit(None).cast(types[c].dataType).alias(c) for c in (*spec.tracked, *spec.pass_through)])
    rows = scd2._ordered_rows(dims.empty_order_dim(spark), events, spec)
    plan = scd2._folded_versions(rows, spec)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan
