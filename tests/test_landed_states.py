"""States as of every landing day and month against loads and views of the rows landed by then."""
import datetime as dt

import pytest

from larder.plans import dimensions as dims, landed_states
from larder.plans.loads import Warehouse
from larder.plans.orders import CURRENT_LINES_SQL
from larder.sinks import audit
from larder.sinks.publish import read_current
from tests import brute
from tests.compare import _norm, _sort_key, assert_rows_equal, rows_of_spark
from tests.conftest import data_folder, duck_for


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
def test_restated_revenue_matches_the_lines_known_at_each_month_end(spark, folder_name):
    folder = data_folder(folder_name)
    con = duck_for(folder)
    first, last = con.execute("SELECT date_trunc('month', min(d))::DATE, date_trunc('month', max(d))::DATE FROM (SELECT data_date AS d "
                              "FROM order_details UNION ALL SELECT data_date FROM order_header)").fetchone()
    expected, before, month = [], {}, first
    while month <= last:
        following = (month + dt.timedelta(days=32)).replace(day=1)
        for table in ("order_details", "order_header", "warehouse"):
            con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet') "
                        f"WHERE data_date < '{following}'")
        state = {m: (lines, revenue) for m, lines, revenue in con.execute(
            f"SELECT date_trunc('month', ORDER_DATE)::DATE, count(*), sum(QUANTITY * UNIT_SALE_PRICE) FROM ({CURRENT_LINES_SQL}) "
            "WHERE ORDER_DATE IS NOT NULL GROUP BY 1").fetchall()}
        for order_month in {*state, *before}:
            lines, revenue = state.get(order_month, (0, 0))
            expected.append((month, order_month, lines, revenue, revenue - before.get(order_month, (0, 0))[1]))
        before, month = state, following
    expected = sorted((tuple(map(_norm, row)) for row in expected), key=_sort_key)
    assert_rows_equal(rows_of_spark(landed_states.revenue_restatement(spark, folder)), expected)


def test_complete_history_matches_daily_loads_of_the_whole_source(spark, tmp_path):
    folder, wh = data_folder("odd"), Warehouse(str(tmp_path))
    tables = [[r.asDict() for r in spark.read.parquet(f"{folder}/{t}.parquet").collect()]
              for t in ("order_details", "order_header", "warehouse")]
    versions, loads = brute.order_dimension(*tables, whole_source=True)
    landed_states.load_complete_history(spark, wh, folder)
    columns = dims.OUTPUT_ORDER["ORDER"]
    expected = sorted((tuple(_norm(row[c]) for c in columns) for row in versions), key=_sort_key)
    assert_rows_equal(rows_of_spark(read_current(spark, wh.dim("ORDER"))), expected)
    log = {r.LOAD_DATE: (r.ROWS_INSERTED, r.ROWS_UPDATED) for r in audit.read_audit(spark, wh.audit).collect()}
    assert log == {day: (inserted, updated) for day, inserted, updated in loads}
