from itertools import combinations

import pytest

from pyspark.sql import functions as F

from larder.plans import facts, sales_analysis as sales, strict_staging, validation
from larder.plans.jobs import link_sales, sales_fact
from tests.compare import assert_same
from tests.conftest import data_folder, duck_for

CASES = [
    (sales.sales_cube, sales.SALES_CUBE_SQL),
    (sales.products_bought_together, sales.PRODUCT_PAIRS_SQL),
    (sales.yoy_growth_drivers, sales.GROWTH_DRIVERS_SQL),
    (validation.reject_worklist, validation.REJECT_WORKLIST_SQL),
    (facts.reconcile_lines_to_fact, facts.LINE_OUTCOMES_SQL),
    (facts.monthly_stock_ledger, facts.STOCK_LEDGER_SQL),
    (strict_staging.strict_staging_run, strict_staging.STRICT_STAGING_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder_name, query, sql):
    folder = data_folder(folder_name)
    assert_same(query(spark, folder), duck_for(folder), sql)


def test_pairs_of_very_large_orders_are_all_counted(spark):
    orders = {1: range(300), 2: range(0, 300, 2), 3: range(0, 300, 3), 4: [0, 6, 7], 5: [5]}
    counts = {}
    for products in orders.values():
        for pair in combinations(products, 2):
            counts[pair] = counts.get(pair, 0) + 1
    held = spark.createDataFrame([(o, p) for o, products in orders.items() for p in products], "order long, product long")
    found = sales.frequent_pairs(held, 3, products_a_task=40).collect()
    assert {(r.product_a, r.product_b): r.orders_both for r in found} == {pair: n for pair, n in counts.items() if n >= 3}


def test_returns_refer_to_the_sales_fact(spark):
    folder = data_folder("odd")
    lines = {}
    for row in sales_fact(spark, folder).orderBy("ORDER_NUMBER").collect():
        lines.setdefault(row.ORDER_DETAIL_CODE, row)
    returns = {r.return_code: r for r in facts.latest_returns(spark, folder).collect()}
    found = facts.returns_fact(spark, folder).collect()
    assert sorted(r.RETURN_CODE for r in found) == sorted(returns)
    assert any(r.ORDER_NUMBER is None for r in found) and any(r.REFUND for r in found)
    for row in found:
        line, back = lines.get(row.ORDER_DETAIL_CODE), returns[row.RETURN_CODE]
        for column in ("ORDER_NUMBER", "PRODUCT_KEY", "RETAILER_KEY", "WAREHOUSE_KEY", "ORDER_KEY"):
            assert row[column] == (line and line[column])
        assert row.REFUND == (line and back.return_quantity * line.UNIT_SALE_PRICE)


def test_lines_in_the_fact_add_up_to_it(spark):
    folder = data_folder("sf0.001")
    fact = sales_fact(spark, folder)
    outcomes = facts.reconcile_lines_to_fact(spark, folder).where("outcome = 'in fact'")
    assert outcomes.selectExpr("sum(row_count)", "sum(line_value)").first() == fact.selectExpr("count(*)", "sum(REVENUE)").first()


def test_cube_tells_retailers_apart_before_the_levels(spark):
    """Made-up cells of three retailers, one unknown: the flags of each level add up to its distinct retailers."""
    rows = [(None, 1, 5, 1, 7), (None, 1, 5, 2, 7), (None, 2, 5, 1, 7), (None, 1, 5, 1, 8), (None, 1, None, 1, 8), (None, 1, 5, 1, None)]
    cells = spark.createDataFrame(rows, "order_month date, country_code int, product_brand_code int, order_method_code int, retailer long")
    flagged = sales.first_cells(cells)
    assert len([c for c in flagged.columns if c.startswith("first_")]) == 16
    for used in ([], ["country_code"], ["product_brand_code"], ["country_code", "order_method_code"], list(sales.CUBE_DIMENSIONS)):
        flag = f"first_{sales.level_name(used)}"
        found = flagged.groupBy(*used).agg(F.count_if(flag).alias("n"))
        expected = cells.groupBy(*used).agg(F.countDistinct("retailer").alias("n"))
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_order_keys_meet_lines_where_these_are(spark, capsys):
    """Lines placed by order do not move again for their order key; closed versions and those without a line give none."""
    lines = spark.createDataFrame(
        [(1, 10, "5", 7, 3, 1, 2, 4.0), (2, 10, "5", 7, 3, 1, 1, 4.0), (1, 11, None, None, None, None, 1, 1.0)],
        "ORDER_DETAIL_CODE long, ORDER_NUMBER long, BRANCH_CODE string, PRODUCT_NUMBER long, RETAILER_SITE_CODE long, "
        "ORDER_METHOD_CODE int, QUANTITY int, UNIT_SALE_PRICE double").withColumn("ORDER_DATE", F.lit("2024-01-01").cast("date"))
    orders = spark.createDataFrame(
        [(1, 10, 1, "2024-02-01"), (1, 10, 4, None), (2, 10, 2, None), (3, 12, 3, None)],
        "ORDER_DETAIL_CODE long, ORDER_NUMBER long, ORDER_KEY long, END_EFFECTIVE_DATE string")
    dimension = lambda code, key: spark.createDataFrame([(7 if code == "PRODUCT_NUMBER" else 5, 70)], f"{code} long, {key} long")
    fact = link_sales(lines.repartition("ORDER_NUMBER"), orders, dimension("PRODUCT_NUMBER", "PRODUCT_KEY"),
                      dimension("RETAILER_SITE_CODE", "RETAILER_KEY"), dimension("BRANCH_CODE", "WAREHOUSE_KEY"),
                      dimension("METHOD_CODE", "METHOD_KEY"))
    capsys.readouterr()
    fact.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(ORDER_NUMBER") == 2 and "hashpartitioning(ORDER_DETAIL_CODE" not in plan
    assert "Join [ORDER_DETAIL_CODE" not in plan
    assert sorted((r.ORDER_DETAIL_CODE, r.ORDER_NUMBER, r.ORDER_KEY, r.PRODUCT_KEY, r.WAREHOUSE_KEY) for r in fact.collect()) == [
        (1, 10, 4, 70, 70), (1, 11, None, None, None), (2, 10, 2, 70, 70)]


def test_lines_without_returns_do_not_move(spark):
    """The codes of returned lines go to the sales, whatever size Spark takes them to have; each return finds its line."""
    returns = spark.createDataFrame([(1, 100, 1, 2), (2, 300, 1, 1)], "return_code long, order_detail_code long, return_reason_code int, "
                                    "return_quantity int").withColumn("return_date", F.lit("2024-01-01").cast("date"))
    sales_rows = spark.createDataFrame(
        [(100, 11, 5, 7, 8, 9, 2.0), (100, 10, 4, 7, 8, 9, 3.0), (200, 10, 6, 7, 8, 9, 4.0)],
        "ORDER_DETAIL_CODE long, ORDER_NUMBER long, ORDER_KEY long, PRODUCT_KEY long, RETAILER_KEY long, WAREHOUSE_KEY long, "
        "UNIT_SALE_PRICE double")
    reasons = spark.createDataFrame([(1, 50)], "RETURN_REASON_CODE int, RETURN_REASON_KEY long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = facts.link_returns(returns, sales_rows, reasons)
        plan = fact._jdf.queryExecution().executedPlan().toString()
        found = sorted((r.RETURN_CODE, r.ORDER_NUMBER, r.ORDER_KEY, r.RETURN_REASON_KEY) for r in fact.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [line for line in plan.splitlines() if "LeftSemi" in line and "BroadcastHashJoin" in line]
    assert found == [(1, 10, 4, 50), (2, None, None, 50)]
