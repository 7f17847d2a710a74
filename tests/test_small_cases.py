"""Hand-sized cases for reports whose answer is empty on the generated tables.

The rows are made up for the test.
"""

import datetime as dt
import decimal

from larder.plans import reports
from tests.compare import assert_same
from tests.conftest import duck_for
from tests.test_streaming import HEADER_SCHEMA, LINE_SCHEMA, WAREHOUSE_SCHEMA

INVENTORY_SCHEMA = ("inventory_year int, inventory_month int, product_number bigint, branch_code bigint, "
                    "closing_inventory int, unit_cost decimal(18,2), source_id string, data_date timestamp_ntz")


def test_inventory_without_sales_on_small_tables(spark, tmp_path):
    folder = str(tmp_path / "tables")
    t = dt.datetime(2024, 2, 1, 9)
    d = decimal.Decimal
    lines = [(1, 10, 5, 2, d("1.00"), d("3.00"), d("2.50"), None, "Internal_DB", t),
             (2, 11, 6, 1, d("1.00"), d("3.00"), d("2.50"), None, "Internal_DB", t)]
    headers = [(10, "Ace", 1, "2023-05-02", None, 1, 1, "Internal_DB", t),
               (11, "Bee", 2, "2024-01-09", None, 1, 1, "Internal_DB", t)]
    inventory = [(2023, 1, 5, 1, 10, d("1.00"), "Internal_DB", t),    # product 5 sold in 2023
                 (2024, 1, 5, 1, 7, d("1.00"), "Internal_DB", t),     # but not in 2024
                 (2024, 2, 5, 1, None, d("1.00"), "Internal_DB", t),
                 (2024, 2, 5, 1, None, d("1.00"), "Internal_DB", t),  # exact repeat
                 (2023, 3, 6, 1, 4, d("1.00"), "Internal_DB", t),     # product 6 sold only in 2024
                 (None, 3, 7, 1, 4, d("1.00"), "Internal_DB", t),     # rejected: no year
                 (2024, 3, None, 1, 4, d("1.00"), "Internal_DB", t)]  # rejected: no product
    for name, rows, schema in (("order_details", lines, LINE_SCHEMA), ("order_header", headers, HEADER_SCHEMA),
                               ("warehouse", [], WAREHOUSE_SCHEMA), ("inventory_levels", inventory, INVENTORY_SCHEMA)):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    got = reports.inventory_without_sales(spark, folder)
    assert sorted(tuple(r) for r in got.collect()) == [(5, 2024, 2, 7.0), (6, 2023, 1, 4.0)]
    assert_same(got, duck_for(folder), reports.INVENTORY_WITHOUT_SALES_SQL)
    cover = reports.inventory_cover(spark, folder)
    assert_same(cover, duck_for(folder), reports.INVENTORY_COVER_SQL)
