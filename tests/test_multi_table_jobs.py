"""Jobs that run several loads, and the return model, on the smallest data."""

import datetime as dt

import pytest

from larder.plans import files, jobs, models
from larder.plans.loads import Warehouse, run_daily, run_product_load
from larder.sinks.publish import read_current


def test_lookup_loads_report_their_names(spark, sf0001):
    rows = jobs.load_all_lookups(spark, sf0001).collect()
    assert {r.job_name for r in rows} == {"load_dim_country", "load_dim_return_reason", "load_dim_order_method",
                                          "load_dim_retailer", "load_dim_warehouse", "load_dim_product_name"}
    assert all(r.status == "SUCCESS" and r.final_rows > 0 for r in rows)


def test_daily_load_publishes_named_products(spark, sf0001, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    run_daily(spark, wh, sf0001)
    alone, _ = jobs.product_dimension(spark, sf0001)
    published = read_current(spark, wh.dim("PRODUCT"))
    assert published.count() == alone.count()
    assert published.exceptAll(alone.select(*published.columns)).count() == 0
    assert published.where("PRODUCT_NAME is not null").count() > 0


def test_product_load_needs_names(spark, sf0001, tmp_path):
    with pytest.raises(LookupError):
        run_product_load(spark, Warehouse(str(tmp_path / "wh")), sf0001)


def test_return_model_ranks_held_out_lines(spark):
    from tests.conftest import data_folder

    folder = data_folder("sf0.01")
    scores = models.return_risk_model(spark, folder)
    rows = scores.join(models.return_labels(spark, folder), ["ORDER_DETAIL_CODE", "ORDER_NUMBER"]).collect()
    returned = [r.return_probability for r in rows if r.label == 1]
    kept = [r.return_probability for r in rows if r.label == 0]
    better = sum((a > b) + 0.5 * (a == b) for a in returned for b in kept)
    assert better / (len(returned) * len(kept)) >= 0.60
    assert all(0 <= r.return_probability <= 1 for r in rows)


def test_landing_again_at_the_same_time_adds_nothing(spark, sf0001, tmp_path):
    out, when = str(tmp_path / "out"), dt.datetime(2025, 4, 1)
    counts = []
    for _ in range(2):
        files.land_exports(spark, sf0001, when, out)
        snapshots = spark.read.option("recursiveFileLookup", "true").option("header", "true").option("multiLine", "true")
        counts.append(snapshots.option("escape", '"').csv(out).count())
    assert counts[0] == counts[1] > 0
