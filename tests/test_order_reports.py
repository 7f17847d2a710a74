"""Reports over the order dimension and the order lines, and the whole daily run, against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from larder.plans import jobs, models, reports
from larder.plans.loads import Warehouse
from larder.plans.orders import current_lines
from larder.sinks import audit
from tests.conftest import data_folder


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.001")


@pytest.fixture(scope="module")
def lines(spark, folder):
    return [r for r in current_lines(spark, folder).collect() if r.ORDER_DATE]


def test_versions_of_a_day_and_their_numbers(spark, folder):
    versions, day = jobs.order_dimension(spark, folder).collect(), dt.date(2024, 6, 30)
    valid = {(r.ORDER_KEY, r.VERSION_NUM) for r in versions if r.BEGIN_EFFECTIVE_DATE <= day and (
        r.END_EFFECTIVE_DATE is None or day < r.END_EFFECTIVE_DATE)}
    found = jobs.order_dim_as_of(spark, folder).collect()
    assert valid and {(r.ORDER_KEY, r.VERSION_NUM) for r in found} == valid and len(found) == len(valid)
    depth = Counter(Counter((r.ORDER_DETAIL_CODE, r.ORDER_NUMBER) for r in versions).values())
    stats = jobs.order_version_stats(spark, folder).collect()
    assert {(r.version_count, r.line_keys, r.closed_rows) for r in stats} == {(n, k, k * (n - 1)) for n, k in depth.items()}


def test_lines_whose_product_is_in_the_dimension(spark, folder, lines):
    names = {r.PRODUCT_NUMBER: r.PRODUCT_NAME for r in jobs.product_dimension(spark, folder)[0].collect()}
    want = defaultdict(lambda: [0] * 5)
    for r in lines:
        if r.PRODUCT_NUMBER is not None:
            value, there = r.QUANTITY * r.UNIT_SALE_PRICE, r.PRODUCT_NUMBER in names
            row = (1, there, names.get(r.PRODUCT_NUMBER) is not None, value, value * there)
            want[r.ORDER_DATE.year] = [a + b for a, b in zip(want[r.ORDER_DATE.year], row)]
    assert {r[0]: list(r[1:]) for r in jobs.product_dimension_coverage(spark, folder).collect()} == want


def test_forecast_blends_recent_months_and_last_year(spark, folder, lines):
    units = Counter()
    for r in lines:
        if r.PRODUCT_NUMBER is not None:
            units[r.PRODUCT_NUMBER, 12 * r.ORDER_DATE.year + r.ORDER_DATE.month] += r.QUANTITY
    last = max(month for _, month in units)
    found = models.demand_forecast(spark, folder).collect()
    assert len(found) == 3 * len({product for product, _ in units})
    for r in found:
        month = 12 * r.forecast_month.year + r.forecast_month.month
        recent = sum(units[r.product_number, last - back] for back in range(3)) / 3
        assert r.forecast_units == pytest.approx((recent + units[r.product_number, month - 12]) / 2, abs=0.051)
        assert r.suggested_order == pytest.approx(max(0, r.quarter_units - r.stock_on_hand))


def test_segments_measure_every_retailer(spark, folder, lines):
    orders, latest = defaultdict(set), {}
    for r in lines:
        orders[r.RETAILER_SITE_CODE].add(r.ORDER_NUMBER)
        latest[r.RETAILER_SITE_CODE] = max(r.ORDER_DATE, latest.get(r.RETAILER_SITE_CODE, r.ORDER_DATE))
    found = {r.retailer_site_code: r for r in models.retailer_segmentation(spark, folder).collect()}
    assert {site: (r.orders, r.recency_days) for site, r in found.items()} == {
        site: (len(own), (max(latest.values()) - latest[site]).days) for site, own in orders.items()}
    champions = [r for r in found.values() if r.segment == "champions"]
    assert all(min(r.r_score, r.f_score, r.m_score) >= 4 for r in champions)


def test_ranks_in_bands_equal_plain_ranks(spark):
    rows = [(group, (7 * n) % 50) for group in (1, 2, None) for n in range(90 if group == 1 else 5)] + [(3, 4)]
    found = reports.rank_in_bands(spark.createDataFrame(rows, "part int, value long"), "part", "value", bands=8).collect()
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(str((
        group, value, sum(v for g, v in rows if g == group), 1 + sum(g == group and v > value for g, v in rows))) for group, value in rows)


def test_whole_daily_run(spark, folder):
    steps = jobs.full_daily_run(spark, folder).collect()
    assert [(r.step, r.status) for r in steps] == [
        ("validate_and_stage", "SUCCESS"), ("load_all_lookups", "SUCCESS"), ("daily_load", "SUCCESS")]
    assert steps[0].rows_in == steps[0].rows_out and all(r.rows_out > 0 for r in steps)


def test_a_failing_step_ends_the_run_and_is_logged(spark, tmp_path):
    warehouse = Warehouse(str(tmp_path / "warehouse"))
    steps = jobs.run_all_steps(spark, warehouse, str(tmp_path / "nothing here")).collect()
    assert [tuple(r) for r in steps] == [("validate_and_stage", "FAILED", 0, 0)]
    (logged,) = audit.read_audit(spark, warehouse.audit).collect()
    assert (logged.JOB_NAME, logged.STATUS) == ("validate_and_stage", "FAILED") and "nothing here" in logged.ERROR_MESSAGE
