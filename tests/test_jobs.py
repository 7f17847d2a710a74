import pytest

from larder.plans import jobs
from tests.compare import assert_same
from tests.conftest import data_folder, duck_for

CASES = [
    (jobs.load_dim_country, jobs.COUNTRY_DIMENSION_SQL),
    (jobs.load_dim_return_reason, jobs.RETURN_REASON_DIMENSION_SQL),
    (jobs.load_dim_order_method, jobs.ORDER_METHOD_DIMENSION_SQL),
    (jobs.load_dim_retailer, jobs.RETAILER_DIMENSION_SQL),
    (jobs.load_dim_warehouse, jobs.WAREHOUSE_DIMENSION_SQL),
    (jobs.load_dim_product_name, jobs.PRODUCT_NAME_DIMENSION_SQL),
    (lambda s, f: jobs.product_dimension(s, f)[0], jobs.PRODUCT_DIMENSION_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=["country", "return_reason", "order_method", "retailer",
                                                  "warehouse", "product_name", "product"])
def test_lookup_replays_match_sql(spark, folder_name, query, sql):
    folder = data_folder(folder_name)
    assert_same(query(spark, folder), duck_for(folder), sql)
