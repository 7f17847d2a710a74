import datetime as dt
import json

from pyspark.sql import functions as F

from larder.functions.lineage import row_counts, stamp_lineage
from larder.plans.catalogue import VALIDATION_RULES
from larder.sinks import csv_files
from larder.sinks.csv_files import write_csv
from larder.sources.config import read_control_table, read_delimiter_config
from larder.sources.snapshots import list_snapshots, read_snapshots


def test_snapshots_match_entity_exactly_and_pick_latest(spark, tmp_path):
    root = str(tmp_path / "raw")
    schema = "k string, v string"
    for name, rows in (("PRODUCT_20240101000000.csv", [("a", "1")]),
                       ("PRODUCT_20240201000000_20240202000000.csv", [("b", " 2 ")]),
                       ("PRODUCT_NAME_LOOKUP_20240301000000.csv", [("c", "3")])):
        write_csv(spark.createDataFrame(rows, schema), f"{root}/{name}")
    snaps = list_snapshots(spark, root, "PRODUCT")
    assert [t for t, _ in snaps] == ["20240101000000", "20240202000000"]
    assert [tuple(r) for r in read_snapshots(spark, root, "PRODUCT", schema).collect()] == [("b", " 2 ")]
    assert read_snapshots(spark, root, "PRODUCT", schema, latest_only=False).count() == 2
    assert read_snapshots(spark, root, "MISSING", schema).count() == 0


def test_delimiter_config_and_control_table(spark, tmp_path):
    cfg = tmp_path / "config.json"
    cfg.write_text(json.dumps([{"name": "WAREHOUSE", "delimiter": "|"}, {"name": "RETAILER", "delimiter": ";"}]))
    assert read_delimiter_config(spark, str(cfg)) == {"WAREHOUSE": "|", "RETAILER": ";"}
    rows = []
    for table, kinds in VALIDATION_RULES.items():
        for kind, cols in kinds.items():
            rows += [(table.lower(), kind, c.lower(), i) for i, c in enumerate(cols)]
    ctl = tmp_path / "control"
    spark.createDataFrame(rows, "table_name string, rule_kind string, column_name string, position int") \
        .write.option("header", "true").csv(str(ctl))
    assert read_control_table(spark, str(ctl)) == VALIDATION_RULES


def test_lineage_and_row_counts(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    ts = dt.datetime(2025, 1, 1, 12)
    stamped = stamp_lineage(df, "LKP FILE", ts).collect()
    assert all(r.SOURCE_ID == "LKP FILE" and r.DATA_DATE == ts for r in stamped)
    counts = {r.table_name: r.row_count for r in row_counts({"a": df, "b": df.where(F.col("x") > 1)}).collect()}
    assert counts == {"a": 2, "b": 1}


def test_snapshots_are_written_in_bounded_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "RECORDS_A_FILE", 40)
    csv_files.write_csv(spark.range(100).coalesce(1), str(tmp_path / "rows.csv"))
    assert len(list((tmp_path / "rows.csv").glob("*.csv"))) == 3
    assert csv_files.read_csv(spark, str(tmp_path / "rows.csv"), "id long").distinct().count() == 100
