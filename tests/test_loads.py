import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.operators.keys import assign_sequence
from larder.operators.scd2 import BackdatedLoadError
from larder.plans import dimensions as dims, jobs
from larder.plans.loads import Warehouse, run_order_load, run_scd1_load
from larder.sinks import audit
from larder.sinks.publish import count_current, latest_entry, read_current
from tests.conftest import data_folder


def _equal(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0


def test_sequence_matches_global_row_number(spark):
    rows = [(d, k) for d in range(5) for k in range(0, 300000, 7919) if (d + k) % 3]
    df = spark.createDataFrame(rows, "d int, k long")
    got = assign_sequence(df, ["d", "k"], 10, "seq", span=50000)
    want = spark.sql("SELECT d, k, 10 + row_number() OVER (ORDER BY d, k) AS seq FROM {df}", df=df)
    _equal(got.select("d", "k", F.col("seq").cast("long")), want.select("d", "k", F.col("seq").cast("long")))


def test_rows_of_one_version_share_its_number(spark):
    rows = [(1, 5, True), (1, 5, False), (1, 70000, True), (2, 3, True), (2, 3, False), (2, 3, False), (2, 4, True)]
    got = assign_sequence(spark.createDataFrame(rows, "d int, k long, begins boolean"), ["d", "k"], 10, "seq", first="begins")
    assert sorted((r.d, r.k, r.seq) for r in got.collect()) == [
        (1, 5, 11), (1, 5, 11), (1, 70000, 12), (2, 3, 13), (2, 3, 13), (2, 3, 13), (2, 4, 14)]


def test_batches_publish_same_dimension_as_one_replay(spark, tmp_path):
    folder = data_folder("sf0.001")
    wh = Warehouse(str(tmp_path / "wh"))
    run_order_load(spark, wh, folder, batch="quarter")
    _equal(read_current(spark, wh.dim("ORDER")), jobs.order_dimension(spark, folder))
    success = audit.read_audit(spark, wh.audit).where("STATUS = 'SUCCESS'")
    days = dims.order_load_days(spark, folder).count()
    assert success.count() == days
    assert success.select("LOAD_DATE").distinct().count() == days


def test_daily_publication_equals_replay_for_first_days(spark, tmp_path):
    folder = data_folder("odd")
    wh = Warehouse(str(tmp_path / "wh"))
    days = sorted(r._day for r in dims.order_load_days(spark, folder).collect())[:6]
    run_order_load(spark, wh, folder, batch="day", upto=days[-1])
    assert latest_entry(spark, wh.dim("ORDER")).version == len(days)
    want, _ = dims.replay_order(spark, data_folder("odd"))
    # Versions begun by the sixth day, with closings after it undone, are the state after six days.
    cut = F.lit(days[-1])
    state = read_current(spark, wh.dim("ORDER"))
    ref = want.where(F.col("BEGIN_EFFECTIVE_DATE") <= cut)
    assert state.count() == ref.count()
    assert set(r.ORDER_KEY for r in state.collect()) == set(r.ORDER_KEY for r in ref.collect())


def test_stop_before_commit_then_resume(spark, tmp_path):
    folder = data_folder("sf0.001")
    wh = Warehouse(str(tmp_path / "wh"))

    def stop(version):
        if version == 3:
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        run_order_load(spark, wh, folder, batch="quarter", before_commit=stop)
    assert latest_entry(spark, wh.dim("ORDER")).version == 2
    run_order_load(spark, wh, folder, batch="quarter")
    _equal(read_current(spark, wh.dim("ORDER")), jobs.order_dimension(spark, folder))
    success = audit.read_audit(spark, wh.audit).where("STATUS = 'SUCCESS'")
    assert success.count() == success.select("LOAD_DATE").distinct().count()


def test_backdated_load_is_refused_and_logged(spark, tmp_path):
    folder = data_folder("sf0.001")
    wh = Warehouse(str(tmp_path / "wh"))
    run_order_load(spark, wh, folder, batch="all")
    before = read_current(spark, wh.dim("ORDER"))
    with pytest.raises(BackdatedLoadError):
        run_order_load(spark, wh, folder, days=[dt.date(2023, 1, 1)])
    _equal(read_current(spark, wh.dim("ORDER")), before)
    failed = audit.read_audit(spark, wh.audit).where("STATUS = 'FAILED'").collect()
    assert len(failed) == 1 and failed[0].ROWS_INSERTED == 0 and failed[0].ERROR_MESSAGE


def test_incremental_equals_full(spark):
    folder = data_folder("sf0.001")
    got = jobs.incremental_order_load(spark, folder)
    _equal(got, jobs.order_dimension(spark, folder).select(*got.columns))


def test_restart_job_equals_full(spark):
    folder = data_folder("sf0.001")
    _equal(jobs.daily_load_restart(spark, folder), jobs.order_dimension(spark, folder))


def test_scd1_loads_day_by_day_equal_replay(spark, tmp_path):
    folder = data_folder("odd")
    wh = Warehouse(str(tmp_path / "wh"))
    run_scd1_load(spark, wh, dims.RETAILER, "RETAILER", dims.retailer_events(spark, folder), batch="day")
    _equal(read_current(spark, wh.dim("RETAILER")), jobs.load_dim_retailer(spark, folder))


def test_product_audit_totals(spark):
    folder = data_folder("sf0.01")
    audit_rows = jobs.product_load_audit(spark, folder).collect()
    dim, _ = jobs.product_dimension(spark, folder)
    assert sum(r.ROWS_INSERTED for r in audit_rows) == dim.count()


def test_order_versions_never_overlap(spark):
    dim = jobs.order_dimension(spark, data_folder("odd"))
    keys = ["ORDER_DETAIL_CODE", "ORDER_NUMBER"]
    active = dim.where(F.col("END_EFFECTIVE_DATE").isNull()).groupBy(*keys).count()
    assert active.where("count <> 1").count() == 0
    assert dim.select("ORDER_KEY").distinct().count() == dim.count()
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy("VERSION_NUM")
    chained = dim.withColumn("_next_begin", F.lead("BEGIN_EFFECTIVE_DATE").over(w))
    assert chained.where(F.col("_next_begin").isNotNull()
                         & (F.col("_next_begin") != F.col("END_EFFECTIVE_DATE"))).count() == 0


def test_state_of_one_publication_needs_no_shuffle(spark, tmp_path, capsys):
    """The first load's changes are read as they are; a small later one replaces only the rows that it changed."""
    folder, wh = data_folder("sf0.001"), Warehouse(str(tmp_path / "wh"))
    days = sorted(r._day for r in dims.order_load_days(spark, folder).collect())
    run_order_load(spark, wh, folder, upto=days[-20])
    read_current(spark, wh.dim("ORDER")).explain()
    assert "Exchange" not in capsys.readouterr().out
    run_order_load(spark, wh, folder)
    state = read_current(spark, wh.dim("ORDER"))
    _equal(state, jobs.order_dimension(spark, folder))
    assert count_current(spark, wh.dim("ORDER")) == state.count()


def test_later_publications_replace_rows_without_moving_the_dimension(spark, tmp_path, capsys):
    """Only the keys that later loads changed are looked up; no row is merged with others by key."""
    folder, wh = data_folder("sf0.001"), Warehouse(str(tmp_path / "wh"))
    days = sorted(r._day for r in dims.order_load_days(spark, folder).collect())
    for last in (days[-60], days[-30], days[-1]):
        run_order_load(spark, wh, folder, upto=last)
    state = read_current(spark, wh.dim("ORDER"))
    _equal(state, jobs.order_dimension(spark, folder))
    capsys.readouterr()
    state.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "max_by" not in plan
