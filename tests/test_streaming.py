"""Streaming jobs against their batch counterparts on small tables built here.

The rows are made up for the test: three landing days of order lines with an
exact repeat, a correction, NULL keys and non-positive values, and headers
that arrive before, with and after their lines.
"""

import datetime as dt
import decimal
import os

from pyspark.sql import functions as F

from larder.plans import orders, reports, validation
from larder.streaming import landing, revenue

LINE_SCHEMA = ("order_detail_code bigint, order_number bigint, product_number bigint, quantity int, "
               "unit_cost decimal(18,2), unit_price decimal(18,2), unit_sale_price decimal(18,2), ship_date date, "
               "source_id string, data_date timestamp_ntz")
HEADER_SCHEMA = ("order_number bigint, retailer_name string, retailer_site_code bigint, order_date string, "
                 "order_close_date date, branch_code bigint, order_method_code int, source_id string, "
                 "data_date timestamp_ntz")
WAREHOUSE_SCHEMA = ("branch_code bigint, address1 string, city string, postal_zone string, country_code int, "
                    "warehouse_branch_code bigint, source_id string, data_date timestamp_ntz")


def D(x):
    return decimal.Decimal(x)


def T(day, hour):
    return dt.datetime(2024, 1, day, hour)


LINES = [
    (1, 10, 5, 2, D("1.00"), D("3.00"), D("2.50"), None, "Internal_DB", T(1, 9)),
    (1, 10, 5, 2, D("1.00"), D("3.00"), D("2.50"), None, "Internal_DB", T(1, 9)),   # exact repeat
    (2, 10, 6, 1, D("1.00"), D("4.00"), D("4.00"), None, "Internal_DB", T(1, 10)),
    (3, 11, 5, 0, D("1.00"), D("3.00"), D("2.50"), None, "Internal_DB", T(1, 11)),  # zero quantity
    (None, 11, 5, 1, D("1.00"), D("3.00"), D("2.50"), None, "Internal_DB", T(2, 9)),  # NULL key
    (1, 10, 5, 4, D("1.00"), D("3.00"), D("2.40"), dt.date(2024, 1, 5), "Internal_DB", T(2, 10)),  # correction
    (4, 12, 7, 3, D("2.00"), D("5.00"), D("5.00"), None, "Internal_DB", T(3, 9)),
    (5, 13, 7, 1, D("2.00"), D("5.00"), D("4.00"), None, "Internal_DB", T(3, 9)),
]
HEADERS = [
    (10, "Ace ", 100, "2023-12-30", None, 1, 1, "Internal_DB", T(1, 8)),
    (11, "Bee", 101, "2024-01-01", None, 1, 2, "Internal_DB", T(1, 8)),
    (12, "Cee", 102, "2024-01-02", None, 2, 1, "Internal_DB", T(3, 12)),   # lands after its line
    (10, "Ace", 100, "2024-01-02", dt.date(2024, 1, 3), 1, 1, "Internal_DB", T(2, 8)),  # order moves month
    (13, None, 103, "2024-01-02", None, 2, 1, "Internal_DB", T(3, 8)),     # rejected header
]
WAREHOUSES = [(1, "A st", "X", "001", 5, 1, "LKP FILE", T(1, 7)), (2, "B st", "Y", "002", 6, 1, "LKP FILE", T(1, 7))]


def _tables(spark, root):
    folder = os.path.join(root, "tables")
    for name, rows, schema in (("order_details", LINES, LINE_SCHEMA), ("order_header", HEADERS, HEADER_SCHEMA),
                               ("warehouse", WAREHOUSES, WAREHOUSE_SCHEMA)):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def _feed(spark, rows, schema, feed_dir):
    """One folder per landing day, oldest first by modification time."""
    df = spark.createDataFrame(rows, schema)
    days = sorted({r[-1].date() for r in rows})
    for i, d in enumerate(days):
        path = f"{feed_dir}/day={d.isoformat()}"
        df.where(F.to_date("data_date") == F.lit(d)).coalesce(1).write.mode("overwrite").parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (1_000_000 + i * 100, 1_000_000 + i * 100))
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(feed_dir).drop("day")


def _equal(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0


def test_validation_stream_counts_equal_batch(spark, tmp_path):
    root = str(tmp_path)
    folder = _tables(spark, root)
    q = landing.validate_lines_stream(_feed(spark, LINES, LINE_SCHEMA, f"{root}/feed"), f"{root}/out",
                                      f"{root}/ck")
    q.awaitTermination()
    got = landing.running_counts(spark, f"{root}/out")
    tagged = validation.validate_order_details(spark, folder)
    want = (tagged.groupBy(F.to_date("data_date").alias("landing_day"),
                           F.coalesce("reject_reason", F.lit("accepted")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("row_count")))
    _equal(got, want.select("landing_day", "outcome", "row_count"))
    # Restarting over the same, fully processed input adds nothing.
    again = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/feed").drop("day")
    q = landing.validate_lines_stream(again, f"{root}/out", f"{root}/ck")
    q.awaitTermination()
    _equal(landing.running_counts(spark, f"{root}/out"), want.select("landing_day", "outcome", "row_count"))


def test_dedupe_stream_passes_each_row_once(spark, tmp_path):
    root = str(tmp_path)
    q = landing.dedupe_stream(_feed(spark, LINES, LINE_SCHEMA, f"{root}/feed"), f"{root}/out", f"{root}/ck")
    q.awaitTermination()
    got = landing.deduped_rows(spark, f"{root}/out", LINE_SCHEMA)
    _equal(got, spark.createDataFrame(LINES, LINE_SCHEMA).distinct())


def test_revenue_stream_applies_corrections_in_place(spark, tmp_path):
    root = str(tmp_path)
    folder = _tables(spark, root)
    q = revenue.revenue_stream(_feed(spark, LINES, LINE_SCHEMA, f"{root}/fl"),
                               _feed(spark, HEADERS, HEADER_SCHEMA, f"{root}/fh"), f"{root}/out", f"{root}/ck")
    q.awaitTermination()
    got = revenue.monthly_revenue(spark, f"{root}/out")
    want = reports.mom_growth(spark, folder).select("month", "revenue")
    _equal(got, want)
    rows = {r.month: r.revenue for r in got.collect()}
    # Order 10 moved to January with its corrected line; December keeps nothing.
    assert dt.date(2023, 12, 1) not in rows
    assert rows[dt.date(2024, 1, 1)] == D("9.60") + D("4.00") + D("15.00")
    assert orders.order_source(spark, folder).count() == 3


def test_revenue_stream_tells_large_keys_apart(spark, tmp_path):
    """Neighbouring line keys above 2**53, where floats round."""
    root, line = str(tmp_path), LINES[2]
    lines = [(2**60 + n, *line[1:]) for n in range(3)] + [(None, *line[1:])]
    revenue.revenue_stream(_feed(spark, lines, LINE_SCHEMA, f"{root}/fl"), _feed(spark, HEADERS, HEADER_SCHEMA, f"{root}/fh"),
                           f"{root}/out", f"{root}/ck").awaitTermination()
    assert [r.revenue for r in revenue.monthly_revenue(spark, f"{root}/out").collect()] == [D("12.00")]


def test_late_rows_pass_the_dedupe_stream_once(spark, tmp_path):
    """The feed's last file holds a row landed long before the others, and a repeat of a stored one."""
    root = str(tmp_path)
    late = (9, 14, 7, 1, D("1.00"), D("2.00"), D("2.00"), None, "Internal_DB", dt.datetime(2023, 1, 1, 9))
    for number, rows in enumerate((LINES[6:], LINES[:6], [late, LINES[0]])):
        path = f"{root}/feed/part={number}"
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + number * 100, 1_000_000 + number * 100))
    feed = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/feed").drop("part")
    landing.dedupe_stream(feed, f"{root}/out", f"{root}/ck").awaitTermination()
    want = spark.createDataFrame([*LINES, late], LINE_SCHEMA)
    _equal(landing.deduped_rows(spark, f"{root}/out", want.schema), want.distinct())


def test_order_revenue_follows_the_newest_rows_without_python(spark, capsys):
    """An order whose newest header has no valid date is in no month; its lines count once each."""
    undated = (12, "Cee", 102, "2024-02-30", None, 2, 1, "Internal_DB", T(4, 9))
    orders = revenue.order_revenue(spark.createDataFrame(LINES, LINE_SCHEMA), spark.createDataFrame([*HEADERS, undated], HEADER_SCHEMA))
    found = {r.order_number: (r.month, r.lines, r.revenue) for r in orders.collect()}
    assert found == {10: (dt.date(2024, 1, 1), 2, D("13.60")), 11: (dt.date(2024, 1, 1), 0, D("0.00")), 12: (None, 1, D("15.00"))}
    orders.explain()
    assert "Python" not in capsys.readouterr().out and "Pandas" not in str(orders._jdf.queryExecution())
