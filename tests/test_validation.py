import pytest

from larder.plans import validation as v
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (v.validate_order_header, v.ORDER_HEADER_REASONS_SQL),
    (v.validate_order_details, v.ORDER_DETAILS_REASONS_SQL),
    (v.validate_product, v.PRODUCT_REASONS_SQL),
    (v.validate_returned_item, v.RETURNED_ITEM_REASONS_SQL),
    (v.validate_inventory_levels, v.INVENTORY_LEVELS_REASONS_SQL),
    (v.check_not_null, v.RETAILER_NAME_PRESENT_SQL),
    (v.check_positive, v.QUANTITY_POSITIVE_SQL),
    (v.check_date_format, v.ORDER_DATE_VALID_SQL),
    (v.check_foreign_key, v.LINE_HAS_ORDER_SQL),
    (v.fk_orphans, v.ORPHAN_RETURNS_SQL),
    (v.fk_inner_join, v.RETURN_WITH_LINE_SQL),
    (v.except_all, v.SURPLUS_LINE_COPIES_SQL),
    (v.conform_schema, v.CONFORMED_ORDER_HEADER_SQL),
    (v.dedupe_by_key, v.LATEST_PRODUCT_ROWS_SQL),
    (v.validation_outcomes, v.VALIDATION_OUTCOMES_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder_name, query, sql):
    from tests.conftest import data_folder
    folder = data_folder(folder_name)
    assert_same(query(spark, folder), duck_for(folder), sql)


def test_preview_is_first_five(spark, sf0001):
    got = v.preview(spark, sf0001).collect()
    con = duck_for(sf0001)
    want = con.execute(v.FIRST_FIVE_LINES_SQL).fetchall()
    assert [(r[0], r[-1]) for r in got] == [(r[0], r[-1]) for r in want]


def test_primary_key_one_good_per_key(spark, odd):
    df = v.check_primary_key(spark, odd)
    rows = df.collect()
    src = spark.read.parquet(f"{odd}/order_details.parquet")
    assert len(rows) == src.count()
    good = [r for r in rows if r.is_good]
    keys = {r.order_detail_code for r in rows if r.order_detail_code is not None}
    assert len(good) == len(keys)
    assert not any(r.is_good for r in rows if r.order_detail_code is None)
    latest = {}
    for r in rows:
        if r.order_detail_code is not None:
            latest[r.order_detail_code] = max(latest.get(r.order_detail_code, r.data_date), r.data_date)
    assert all(r.data_date == latest[r.order_detail_code] for r in good)


def test_dedupe_by_key_takes_latest(spark, odd):
    got = {r.product_number: r for r in v.dedupe_by_key(spark, odd).collect()}
    con = duck_for(odd)
    want = con.execute("SELECT product_number, max(data_date) FROM product WHERE product_number IS NOT NULL "
                       "GROUP BY 1").fetchall()
    assert len(got) == len(want)
    for k, d in want:
        assert got[k].data_date == d


MORE = [
    (v.data_quality_by_month, v.QUALITY_BY_MONTH_SQL),
    (v.duplicate_landing_report, v.DUPLICATE_LANDING_SQL),
    (v.referential_integrity_report, v.REFERENTIAL_INTEGRITY_SQL),
    (v.preview, v.FIRST_FIVE_LINES_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_reports_match_sql(spark, folder_name, query, sql):
    from tests.conftest import data_folder
    folder = data_folder(folder_name)
    assert_same(query(spark, folder), duck_for(folder), sql)


def test_validate_and_stage_writes_and_counts(spark, odd, tmp_path):
    out = str(tmp_path / "stage")
    counts = v.validate_and_stage(spark, odd, out)
    con = duck_for(odd)
    assert_same(counts, con, v.VALIDATE_AND_STAGE_COUNTS_SQL)
    staged = spark.read.parquet(f"{out}/staging/ORDER_DETAILS")
    assert "reject_reason" not in staged.columns
    rejected = spark.read.csv(f"{out}/rejected/ORDER_DETAILS", header=True)
    by_outcome = {r.outcome: r.row_count for r in counts.where("table_name = 'ORDER_DETAILS'").collect()}
    assert staged.count() == by_outcome["accepted"]
    assert rejected.count() == sum(n for o, n in by_outcome.items() if o != "accepted")
    assert spark.read.parquet(f"{out}/staging/COUNTRY").count() == con.execute("SELECT count(*) FROM country").fetchone()[0]
    # Running again replaces the earlier output instead of adding to it.
    v.validate_and_stage(spark, odd, out)
    assert spark.read.parquet(f"{out}/staging/ORDER_DETAILS").count() == by_outcome["accepted"]
