import math

import pytest

from larder.plans import orders, reports as r
from tests.compare import assert_same
from tests.conftest import data_folder, duck_for

CASES = [
    (orders.order_source, orders.ORDER_SOURCE_SQL),
    (r.mom_growth, r.MONTHLY_REVENUE_GROWTH_SQL),
    (r.yoy_growth, r.YEARLY_REVENUE_GROWTH_SQL),
    (r.revenue_by_product_month, r.PRODUCT_MONTH_REVENUE_SQL),
    (r.top_products_by_revenue, r.TOP_PRODUCTS_SQL),
    (r.retailer_revenue_rank, r.RETAILER_RANK_SQL),
    (r.gross_margin_by_brand, r.BRAND_MARGIN_SQL),
    (r.sales_by_country, r.COUNTRY_REVENUE_SQL),
    (r.discount_depth_by_method, r.METHOD_DISCOUNT_SQL),
    (r.return_rate_by_product, r.PRODUCT_RETURN_RATE_SQL),
    (r.returns_by_reason, r.RETURNS_BY_REASON_SQL),
    (r.order_fulfillment_time, r.FULFILLMENT_TIME_SQL),
    (r.open_orders_aging, r.OPEN_ORDERS_AGING_SQL),
    (r.late_arriving_orders, r.LATE_ORDERS_SQL),
    (r.inventory_without_sales, r.INVENTORY_WITHOUT_SALES_SQL),
    (r.order_line_corrections, r.LINE_CORRECTIONS_SQL),
    (r.daily_volume_anomalies, r.VOLUME_ANOMALIES_SQL),
    (r.heavy_hitter_products, r.HEAVY_HITTERS_SQL),
    (r.inventory_cover, r.INVENTORY_COVER_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder_name, query, sql):
    folder = data_folder(folder_name)
    assert_same(query(spark, folder), duck_for(folder), sql)


def test_approx_distinct_within_five_percent(spark):
    folder = data_folder("sf0.01")
    got = {row.order_month: row.distinct_retailers
           for row in r.approx_distinct_retailers_by_month(spark, folder).collect()}
    con = duck_for(folder)
    exact = con.execute(
        "SELECT date_trunc('month', d)::DATE, count(DISTINCT retailer_site_code) FROM ("
        "SELECT retailer_site_code, CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "THEN try_strptime(trim(order_date), '%Y-%m-%d')::DATE END AS d FROM order_header "
        "WHERE order_number IS NOT NULL AND retailer_name IS NOT NULL AND order_date IS NOT NULL) "
        "WHERE d IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for month, n in exact:
        assert abs(got[month] - n) <= 0.05 * n


def test_quantiles_within_rank_tolerance(spark):
    folder = data_folder("sf0.01")
    got = r.approx_line_value_quantiles(spark, folder).collect()
    values = {}
    for row in r.dated_lines(spark, folder).select("ORDER_DATE", "REVENUE").collect():
        values.setdefault(row.ORDER_DATE.replace(day=1), []).append(float(row.REVENUE))
    assert len(got) == len(values)
    for row in got:
        vals = sorted(values[row.month])
        n = len(vals)
        assert row.lines == n
        for q, est in ((0.5, row.p50), (0.95, row.p95)):
            lo = sum(1 for v in vals if v < est)
            hi = sum(1 for v in vals if v <= est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sample_is_reproducible_and_near_one_percent(spark):
    folder = data_folder("sf0.01")
    a = r.sample_lines_for_audit(spark, folder, seed=3)
    b = r.sample_lines_for_audit(spark, folder, seed=3).repartition(3)
    assert sorted(a.collect()) == sorted(b.collect())
    population = orders.latest_lines(spark, folder).count()
    n = a.count()
    assert abs(n - 0.01 * population) <= 4 * math.sqrt(0.01 * population) + 2


def test_name_variants_ignore_case_and_blanks(spark):
    folder = data_folder("sf0.01")
    for row in r.retailer_name_variants(spark, folder).collect():
        assert row.raw_variants > 1 or row.mismatched_orders > 0
        assert row.normal_variants <= row.raw_variants


def _brute_roots(products):
    out = {}
    for p in products:
        seen, cur, depth = set(), p, 0
        root = None
        while True:
            if cur not in products:
                break
            base = products[cur]
            if base is None:
                break
            if base == cur:
                root = cur
                break
            if cur in seen:
                break
            seen.add(cur)
            cur, depth = base, depth + 1
        out[p] = (root, depth if root is not None else None)
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_resolve_base_product_matches_walk(spark, folder_name):
    folder = data_folder(folder_name)
    con = duck_for(folder)
    latest = con.execute(f"SELECT product_number, base_product_number FROM {r.PRODUCT_LATEST_SQL}").fetchall()
    want = _brute_roots(dict(latest))
    got = {row.product_number: (row.root_product_number, row.depth)
           for row in r.resolve_base_product(spark, folder).collect()}
    assert got == want


def test_rollup_sums_variants(spark):
    folder = data_folder("sf0.001")
    roll = r.base_product_revenue_rollup(spark, folder).collect()
    roots = {row.product_number: row.root_product_number for row in r.resolve_base_product(spark, folder).collect()}
    per = r.revenue_by_product_month(spark, folder).collect()
    want = {}
    for row in per:
        root = roots.get(row.product_number)
        if root is None:
            continue
        key = (root, row.month.year)
        lines, rev, variants = want.get(key, (0, 0, set()))
        variants.add(row.product_number)
        want[key] = (lines + row.lines, rev + row.revenue, variants)
    got = {(row.root_product_number, row.year): (row.lines, row.revenue, row.variants) for row in roll}
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in want.items()}
