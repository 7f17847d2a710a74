"""Late rows, and every day's state of the order dimension."""
import datetime as dt

from pyspark.sql import functions as F

from larder.plans import dimensions as dims, jobs, loads
from larder.plans.loads import Warehouse, backfill_orders, run_order_load
from larder.sinks import audit
from larder.sinks.publish import read_as_of, read_current, read_ledger
from tests.conftest import data_folder

VERSION = ["ORDER_DETAIL_CODE", "ORDER_NUMBER", "BEGIN_EFFECTIVE_DATE"]


def day(number):
    return dt.datetime(2024, 1, number, 12)


# Made-up deliveries: (line, order, landing day, quantity).  The late ones fall between, before and beside others.
ON_TIME = [(1, 10, 2, 1), (1, 10, 6, 3), (2, 10, 2, 5), (3, 11, 3, 1), (3, 11, 6, 1), (5, 12, 6, 9)]
LATE = [(1, 10, 4, 2), (2, 10, 6, 5), (4, 11, 3, 7), (5, 12, 4, 9)]


def write_sources(spark, folder, lines, mode):
    rows = [(line, order, 100, quantity, 2.0, 3.0, 3.0, None, "Internal_DB", day(landed)) for line, order, landed, quantity in lines]
    spark.createDataFrame(rows, (
        "order_detail_code long, order_number long, product_number long, quantity int, unit_cost double, unit_price double, "
        "unit_sale_price double, ship_date date, source_id string, data_date timestamp_ntz")).select(
        "order_detail_code", "order_number", "product_number", "quantity",
        *[F.col(c).cast("decimal(18,2)") for c in ("unit_cost", "unit_price", "unit_sale_price")],
        "ship_date", "source_id", "data_date").write.mode(mode).parquet(f"{folder}/order_details.parquet")


def write_lookups(spark, folder):
    spark.createDataFrame(
        [(order, "Shop", 7, "2024-01-01", None, 5, 1, "Internal_DB", day(1)) for order in (10, 11, 12)],
        "order_number long, retailer_name string, retailer_site_code long, order_date string, order_close_date date, "
        "branch_code long, order_method_code int, source_id string, data_date timestamp_ntz",
    ).write.parquet(f"{folder}/order_header.parquet")
    spark.createDataFrame(
        [(5, "Street 1", "Oslo", "0150", 3, 5, "LKP FILE", day(1))],
        "branch_code long, address1 string, city string, postal_zone string, country_code int, warehouse_branch_code long, "
        "source_id string, data_date timestamp_ntz").write.parquet(f"{folder}/warehouse.parquet")


def test_late_rows_are_reported_and_taken_in(spark, tmp_path):
    folder, wh = str(tmp_path / "landing"), Warehouse(str(tmp_path / "wh"))
    write_sources(spark, folder, ON_TIME, "overwrite")
    write_lookups(spark, folder)
    run_order_load(spark, wh, folder)
    before = read_current(spark, wh.dim("ORDER")).collect()

    write_sources(spark, folder, LATE, "append")
    run_order_load(spark, wh, folder)
    assert sorted(map(str, read_current(spark, wh.dim("ORDER")).collect())) == sorted(map(str, before))
    log = audit.read_audit(spark, wh.audit)
    assert {r.LOAD_DATE.day: int(r.ERROR_MESSAGE.split()[0]) for r in log.where("STATUS = 'LATE'").collect()} == {3: 1, 4: 2, 6: 1}

    assert {d.day: n for d, n in backfill_orders(spark, wh, folder).items()} == {3: 1, 4: 2, 6: 1}
    corrected = read_current(spark, wh.dim("ORDER"))
    expected, _ = dims.replay_order(spark, folder)
    rows = lambda table: sorted(map(str, table.drop("ORDER_KEY").collect()))
    assert rows(corrected) == rows(expected)
    version = lambda r: tuple(r[c] for c in VERSION)
    keys = {version(r): r.ORDER_KEY for r in before}
    new = sorted(version(r) for r in corrected.collect() if version(r) not in keys)
    keys |= {v: max(r.ORDER_KEY for r in before) + rank for rank, v in enumerate(new, 1)}
    assert {version(r): r.ORDER_KEY for r in corrected.collect()} == {version(r): keys[version(r)] for r in corrected.collect()}
    assert backfill_orders(spark, wh, folder) == {}
    write_sources(spark, folder, [(9, 12, 9, 1)], "append")
    run_order_load(spark, wh, folder)
    newest = read_current(spark, wh.dim("ORDER"))
    assert newest.where("ORDER_DETAIL_CODE = 9").first().ORDER_KEY == max(keys.values()) + 1
    assert newest.count() == corrected.count() + 1


def test_every_day_stays_readable(spark, tmp_path):
    folder, wh = data_folder("odd"), Warehouse(str(tmp_path / "wh"))
    run_order_load(spark, wh, folder, batch="year")
    states = {r.LOAD_DATE: r for r in jobs.order_states(spark, wh).collect()}
    days = sorted(r._day for r in dims.order_load_days(spark, folder).collect())
    assert sorted(states) == days
    for chosen in (days[0], days[len(days) // 2], days[-1]):
        expected = dims.ordered(dims.replay_order(spark, folder, upto=chosen)[0], "ORDER", ())
        found = read_as_of(spark, wh.dim("ORDER"), chosen)
        assert found.count() == expected.count() and found.exceptAll(expected).count() == 0
        active = found.where("END_EFFECTIVE_DATE is null")
        assert (states[chosen].total_rows, states[chosen].active_rows, states[chosen].active_value) == (
            found.count(), active.count(), active.agg(F.sum(F.expr("QUANTITY * UNIT_SALE_PRICE"))).first()[0])
    log = audit.read_audit(spark, wh.audit).where("STATUS = 'SUCCESS'")
    assert log.count() == len(days) == read_ledger(spark, wh.dim("ORDER")).where("kind = 'changes'").count()


def test_few_late_rows_do_not_move_the_dimension(spark, tmp_path, monkeypatch):
    """The keys of late lines go to the rows of the dimension, whatever size Spark takes them to have."""
    folder, wh, plans = str(tmp_path / "landing"), Warehouse(str(tmp_path / "wh")), []
    write_sources(spark, folder, ON_TIME, "overwrite")
    write_lookups(spark, folder)
    run_order_load(spark, wh, folder)
    write_sources(spark, folder, LATE, "append")
    publish = loads.publish

    def planned(table, *args, **options):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return publish(table, *args, **options)

    monkeypatch.setattr(loads, "publish", planned)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert len(backfill_orders(spark, wh, folder)) == 3
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [line for line in plans[0].splitlines() if "LeftAnti" in line and "BroadcastHashJoin" in line]
    assert not [line for line in plans[0].splitlines() if "LeftAnti" in line and "SortMergeJoin" in line]
