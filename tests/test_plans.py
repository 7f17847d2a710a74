"""Physical plan checks: no Python in the hot path, filters and pruning reach the scan."""

import pytest

from larder.plans import jobs, orders, reports, validation
from tests.conftest import data_folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [validation.validate_order_details, validation.data_quality_by_month,
                                   orders.order_source, reports.mom_growth, reports.revenue_by_product_month,
                                   reports.retailer_name_variants, jobs.order_dimension, jobs.load_dim_retailer],
                         ids=lambda q: q.__name__)
def test_no_python_in_plan(spark, query):
    plan = _plan(query(spark, data_folder("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_accepted_line_filters_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(orders.order_source(spark, data_folder("sf0.001")))
    assert "GreaterThan(unit_sale_price" in plan and "IsNotNull(order_detail_code)" in plan


def test_projection_is_pruned_at_the_scan(spark):
    df = validation.check_positive(spark, data_folder("sf0.001"))
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<order_detail_code:bigint,order_number:bigint,quantity:int>" in scan
