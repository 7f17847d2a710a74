"""Lookup dimensions from delivered text, and faulty deliveries.  All deliveries are made up for the tests."""
import datetime as dt

import pytest

from larder.plans import dimensions as dims
from larder.plans.delivered_lookups import load_delivered_lookups
from larder.plans.loads import ContradictionError, Run, Warehouse, run_scd1_load
from larder.sinks.audit import read_audit
from larder.sinks.publish import read_current

FILES = {
    "RETAILER_20240101090000.dat": ["RETAILER_SITE_CODE;RETAILER_NAME;RETAILER_CONTACT_CODE", " 7 ;Shop;1", "8;\"Two;", "lines\";x",
                                    ";Nameless;3", "7;Shop again;2"],
    "RETAILER_20240105090000.txt": ["RETAILER_NAME;RETAILER_SITE_CODE;RETAILER_CONTACT_CODE", "New;6;5", "Renamed;7;9"],
    "WAREHOUSE_20240101090000.csv": ["BRANCH_CODE|ADDRESS1|CITY|POSTAL_ZONE|COUNTRY_CODE|WAREHOUSE_BRANCH_CODE", "5|Road| Oslo |0150|3|5"],
    "WAREHOUSE_20240301090000.csv": ["BRANCH_CODE|ADDRESS1|CITY|POSTAL_ZONE|COUNTRY_CODE|WAREHOUSE_BRANCH_CODE"],
    "OTHER_20240101090000.csv": ["BRANCH_CODE|CITY", "1|Rome"],
}


def test_from_delivered_text_to_published_dimensions(spark, tmp_path):
    lines = [(number, name, place, line) for number, (name, content) in enumerate(FILES.items()) for place, line in enumerate(content, 1)]
    wh = Warehouse(str(tmp_path))
    load_delivered_lookups(spark, wh, spark.createDataFrame(lines, "file_id long, file_name string, line_number long, line string"))
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 5)
    retailers = read_current(spark, wh.dim("RETAILER")).orderBy("RETAILER_KEY").collect()
    assert list(map(tuple, retailers)) == [(1, 7, "Shop again", 9, "LKP_FILE", first, second),
                                           (2, 8, "Two;\nlines", None, "LKP_FILE", first, first),
                                           (3, 6, "New", 5, "LKP_FILE", second, second)]
    warehouse, = read_current(spark, wh.dim("WAREHOUSE")).collect()
    assert (warehouse.CITY, warehouse.POSTAL_CODE, warehouse.COUNTRY_CODE) == (" Oslo ", "0150", 3)
    assert [r.RETAILER_NAME for r in spark.read.parquet(f"{wh.root}/set_aside/RETAILER").collect()] == ["Nameless"]
    assert read_current(spark, wh.dim("PRODUCT_NAME")) is None


def test_contradicting_rows_leave_the_dimension_as_it_was(spark, tmp_path):
    wh, schema = Warehouse(str(tmp_path)), "COUNTRY_CODE int, COUNTRY_ID string, COUNTRY_NAME string, _day date"
    rows = [(1, "NO", "Norway", dt.date(2024, 1, 1)), (2, "IT", "Italy", dt.date(2024, 1, 1))]
    load = lambda rows: run_scd1_load(spark, wh, dims.COUNTRY, "COUNTRY", spark.createDataFrame(rows, schema), run=Run("r1", "p1"))
    load(rows)
    before = read_current(spark, wh.dim("COUNTRY")).collect()
    with pytest.raises(ContradictionError):
        load([(1, "NO", "Norway", dt.date(2024, 1, 2)), (1, "NO", "Norge", dt.date(2024, 1, 2))])
    assert read_current(spark, wh.dim("COUNTRY")).collect() == before
    failed, = read_audit(spark, wh.audit).where("STATUS = 'FAILED'").collect()
    assert (failed.RUN_ID, failed.PIPELINE_NAME, failed.TABLE_NAME) == ("r1", "p1", "TBL_DIM_COUNTRY_LKP")
    assert "COUNTRY_CODE 1" in failed.ERROR_MESSAGE
