import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from larder.plans import extracts, files
from larder.sinks.csv_files import read_csv
from larder.sources import snapshots
from tests import brute
from tests.conftest import data_folder

DELIMS = {"BRANCH": ",", "WAREHOUSE": "|", "RETAILER": ";", "PRODUCT_NAME_LOOKUP": "\t"}


def parse_file(text, d):
    """Plain reading of a whole file: records of fields, NULL for empty unquoted fields."""
    records, fields, i, n = [], [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            i += 1
            buf = []
            while i < n:
                c = text[i]
                if c == "\\" and i + 1 < n and text[i + 1] == '"':
                    buf.append('"')
                    i += 2
                elif c == '"' and (i + 1 == n or text[i + 1] in (d, "\n")):
                    i += 1
                    break
                elif c == '"' and text[i + 1] == '"':
                    buf.append('"')
                    i += 2
                else:
                    buf.append(c)
                    i += 1
            fields.append("".join(buf))
        else:
            j = i
            while j < n and text[j] not in (d, "\n"):
                j += 1
            fields.append(text[i:j] if j > i else None)
            i = j
        if i >= n:
            records.append(fields)
            return records
        if text[i] == "\n":
            records.append(fields)
            fields = []
        i += 1


def expected_rows(spark, folder):
    lines = spark.read.parquet(f"{folder}/landing_lines.parquet").dropDuplicates(["file_id", "line_number"]).collect()
    by_file = {}
    for r in lines:
        by_file.setdefault((r.file_id, r.file_name), []).append((r.line_number, r.line))
    out = []
    for (fid, name), ls in by_file.items():
        entity = name.rsplit("_", 1)[0]
        if entity not in DELIMS:
            continue
        text = "\n".join(t for _, t in sorted(ls))
        recs = parse_file(text, DELIMS[entity])
        header = recs[0]
        for k, rec in enumerate(recs[1:], start=1):
            for p, col in enumerate(header):
                out.append((fid, name, entity, k, col, rec[p] if p < len(rec) else None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
def test_parse_matches_whole_file_reading(spark, folder_name):
    folder = data_folder(folder_name)
    got = sorted((tuple(r) for r in files.parse_delimited_files(spark, folder).collect()), key=repr)
    assert got == expected_rows(spark, folder)


def test_inventory_counts_and_latest(spark):
    folder = data_folder("sf0.01")
    inv = {r.file_id: r for r in files.file_inventory(spark, folder).collect()}
    parsed = files.parse_delimited_files(spark, folder).collect()
    recs = {}
    for r in parsed:
        recs.setdefault(r.file_id, set()).add(r.record_number)
    for fid, row in inv.items():
        assert row.record_count == len(recs.get(fid, ()))
        assert row.entity == row.file_name.rsplit("_", 1)[0]
        assert row.extension == row.file_name.rsplit(".", 1)[1].lower()
    latest = {}
    for row in inv.values():
        latest[row.entity] = max(latest.get(row.entity, row.snapshot_ts), row.snapshot_ts)
    assert all(row.is_latest == (row.snapshot_ts == latest[row.entity]) for row in inv.values())
    assert not any(r.entity == "PRODUCT" for r in inv.values())


def test_land_exports_round_trip(spark, tmp_path):
    folder = data_folder("sf0.001")
    out = str(tmp_path / "raw")
    t = dt.datetime(2025, 1, 2, 3, 4, 5)
    landed = files.land_exports(spark, folder, t, out)
    rows = landed.collect()
    assert rows and all(r.SOURCE_ID == "Internal_DB" and r.DATA_DATE == t for r in rows)
    snaps = sorted(os.listdir(out))
    names = {r.file_name for r in spark.read.parquet(f"{folder}/landing_lines.parquet").collect()
             if r.file_name.startswith("BRANCH_")}
    assert {f"{n.split('.')[0]}_20250102030405.csv" for n in names} == set(snaps)
    back = read_csv(spark, f"{out}/*.csv", ", ".join(f"`{c}` string" for c in files.BRANCH_COLUMNS)
                    + ", SOURCE_ID string, DATA_DATE timestamp")
    assert back.count() == len(rows)
    # Reordered columns land under their header names.
    first = {(r.file_name, r.record_number): r for r in rows}
    assert all(r.BRANCH_CODE is not None for r in first.values())


def test_land_flat_files_only_configured(spark, tmp_path):
    folder = data_folder("sf0.001")
    summary = files.land_flat_files(spark, folder, dt.datetime(2025, 1, 2), out_root=str(tmp_path / "raw")).collect()
    assert {r.entity for r in summary} <= set(files.FLAT_FILE_CONFIG)
    parsed = files.parse_delimited_files(spark, folder).collect()
    for r in summary:
        recs = {p.record_number for p in parsed if p.file_name == r.file_name}
        assert r.record_count == len(recs)


def test_files_that_differ_by_extension_alone_land_apart(spark, tmp_path):
    """Made-up deliveries: two warehouse files of one moment with different headers, one without records."""
    texts = {"WAREHOUSE_20250101000000.dat": ["BRANCH_CODE|CITY", "1|Oslo", "2|Rome"],
             "WAREHOUSE_20250101000000.txt": ["CITY|BRANCH_CODE|NOTE", "Bern|3|x"],
             "WAREHOUSE_20250102000000.txt": ["CITY|BRANCH_CODE|NOTE"]}
    rows = [(number, name, place, line) for number, (name, lines) in enumerate(texts.items())
            for place, line in enumerate(lines, 1)]
    schema = spark.read.parquet(f"{data_folder('odd')}/landing_lines.parquet").select(
        "file_id", "file_name", "line_number", "line").schema
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "in" / "landing_lines.parquet"))
    out = str(tmp_path / "raw")
    for _ in range(2):  # landing again at the same time adds nothing
        landed = files.land_flat_files(spark, str(tmp_path / "in"), dt.datetime(2025, 1, 3), out_root=out).collect()
        assert sorted(os.listdir(out)) == sorted(r.snapshot_name for r in landed)
        held = {r.file_name: spark.read.option("header", True).csv(f"{out}/{r.snapshot_name}").drop(
            "SOURCE_ID", "DATA_DATE") for r in landed}
        for name, (header, *lines) in texts.items():
            assert held[name].columns == header.split("|")
            assert sorted("|".join(r) for r in held[name].collect()) == sorted(lines)
    names = {r.file_name: r.snapshot_name for r in landed}
    assert names["WAREHOUSE_20250101000000.dat"] == "WAREHOUSE_20250101000000_20250103000000.csv"
    latest = snapshots.list_snapshots(spark, out, "WAREHOUSE")
    assert len(latest) == 3


def test_landing_restart_lands_each_file_once(spark):
    folder = data_folder("sf0.001")
    rows = files.land_files_restart(spark, folder).collect()
    names = [r.file_name for r in rows]
    assert len(names) == len(set(names))
    expected = {r.file_name for r in spark.read.parquet(f"{folder}/landing_lines.parquet").collect()
                if r.file_name.rsplit("_", 1)[0] in files.FLAT_FILE_CONFIG}
    assert set(names) == expected


def test_extract_round_trip(spark, tmp_path):
    folder = data_folder("odd")
    out = str(tmp_path / "extract")
    summary = {r.table_name: r for r in extracts.extract_tables(spark, folder, out_root=out).collect()}
    for table, col in extracts.EXTRACT_LIST:
        src = spark.read.parquet(f"{folder}/{table.lower()}.parquet")
        row = summary[table]
        assert row.row_count == src.count()
        assert (row.min_bound, row.max_bound) == tuple(src.agg({col: "min"}).first()) + tuple(
            src.agg({col: "max"}).first())
        back = read_csv(spark, f"{out}/{row.snapshot_name}", src.schema)
        bounds = back.groupBy(F.input_file_name()).agg(F.min(col), F.max(col)).orderBy(F.min(col)).collect()
        known = [(low, high) for _, low, high in bounds if low is not None]
        assert all(high <= low for (_, high), (low, _) in zip(known, known[1:]))  # parts are ranges
        # '' may come back as NULL; compare with empty strings blanked.
        def blank(df):
            return df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                               if t == "string" else F.col(c) for c, t in df.dtypes])
        assert blank(back).exceptAll(blank(src)).count() == 0
        assert blank(src).exceptAll(blank(back)).count() == 0


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_column_profile_matches_the_parsed_values(spark, folder_name):
    folder, held, in_files = data_folder(folder_name), {}, {}
    for row in files.parse_delimited_files(spark, folder).collect():
        column = (row.entity, row.column_name)
        held.setdefault(column, []).append(row.value)
        in_files.setdefault(column, set()).add(row.file_id)

    def proposed(values):
        whole = lambda v: re.fullmatch("0|-?[1-9][0-9]*", v) and -2 ** 63 <= int(v) < 2 ** 63
        kinds = {"bigint": whole, "date": brute.strict_date}
        return next((kind for kind, fits in kinds.items() if all(map(fits, values))), "string") if values else "unknown"

    found = files.profile_delivered_columns(spark, folder).collect()
    assert held.keys() <= {(r.entity, r.column_name) for r in found}
    for row in found:
        column = (row.entity, row.column_name)
        filled = [v for v in held.get(column, ()) if v is not None]
        assert row.files >= len(in_files.get(column, ()))
        assert row[3:] == (len(held.get(column, ())), len(filled), len(set(filled)), max(map(len, filled), default=None), proposed(filled))
