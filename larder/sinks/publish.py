"""Versioned publication of tables.

Parquet cannot be updated in place, and overwriting a folder that the same
job reads destroys it.  Each publication is therefore written to a new
``data/v=<n>`` folder; only after that write has committed are rows appended
to the table's ledger, and readers always follow the ledger.  A write cut
short leaves no ledger row, so it is never visible and the next attempt
overwrites it.  One writer per table is assumed.

A folder holds either the whole table or only the rows that some days changed.
The ledger has one row for each day, so the table stays readable as it stood
after every one of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from larder.operators.joins import small_enough

LEDGER_SCHEMA = ("version bigint, path string, last_day date, committed_at timestamp, note string, kind string, "
                 "key string, rows_added bigint, rows_updated bigint, started_at timestamp, highest_key bigint, "
                 "landed map<date,bigint>")
WHOLE, CHANGES = "whole", "changes"
# Columns of changed rows: the day, whether it added the row, and whether no later day of the same folder changed it.
CHANGED_ON, ADDED, LATEST = "_day", "_added", "_latest"


def _ledger(root: str) -> str:
    return f"{root}/ledger"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-compatible one)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_ledger(spark: SparkSession, root: str) -> DataFrame | None:
    if not path_exists(spark, _ledger(root)):
        return None
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(_ledger(root))
    except AnalysisException:
        return None


def latest_entry(spark: SparkSession, root: str):
    """The newest ledger row, or None for a table never published."""
    ledger = read_ledger(spark, root)
    if ledger is None:
        return None
    rows = ledger.orderBy(F.desc("version"), F.desc("last_day"), F.desc("kind")).limit(1).collect()
    return rows[0] if rows else None


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest state of a table, or None if it was never published."""
    return read_as_of(spark, root)


def read_as_of(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame | None:
    """The table as it stood after the load of ``day``, or the one before it; by default after the last load.

    The ledger names what to read: the last whole table before that day, and the changes since.
    """
    ledger = read_ledger(spark, root)
    entries = [] if ledger is None else ledger.drop("landed").collect()
    if day is not None:
        entries = [e for e in entries if e.last_day is not None and e.last_day <= day]
    if not entries:
        return None
    order = lambda e: (e.version, e.last_day or dt.date.min)
    whole = max((e for e in entries if e.kind != CHANGES), key=order, default=None)
    later = [e for e in entries if e.kind == CHANGES and (whole is None or order(e) > order(whole))]
    base, highest = (None, None) if whole is None else (spark.read.parquet(whole.path), whole.highest_key)
    if not later:
        return base
    key, paths = later[0].key, sorted({e.path for e in later})
    first = spark.read.parquet(paths[0])
    columns = [c for c in first.columns if c not in (CHANGED_ON, ADDED, LATEST)]
    marked = day is None and LATEST in first.columns  # folders of earlier releases do not mark the latest rows
    if marked and base is None:
        # The first folder's latest rows are a whole table.
        base, highest = first.where(LATEST), max(e.highest_key for e in later if e.path == paths[0])
        paths = paths[1:]
        if not paths:
            return base.select(*columns)
    changes = spark.read.parquet(*paths)
    if marked and highest is not None:
        return _replace_rows(base.select(*columns), changes.where(LATEST), key, columns, highest, later)
    newest = changes.where(F.col(CHANGED_ON) <= F.lit(max(e.last_day for e in later))).groupBy(key).agg(
        F.max_by(F.struct(*columns), CHANGED_ON).alias("row")).select("row.*")
    if base is None:
        return newest
    # Keys above the highest one of the base are new, so only the others can replace rows there.
    replaced = newest.select(key) if highest is None else newest.where(F.col(key) <= highest).select(key)
    return base.join(replaced, key, "left_anti").select(*columns).unionByName(newest)


def _replace_rows(base: DataFrame, changes: DataFrame, key: str, columns: list[str], highest: int, entries: list) -> DataFrame:
    """``base`` after ``changes``, the latest rows of each folder of ``entries``.

    Only a key that was in use before its folder, so up to the highest one then, replaces a row.  Such keys are
    looked up; the rows stay where they are, unless the keys are many.
    """
    spark, used, before = base.sparkSession, {}, highest
    for e in sorted(entries, key=lambda e: (e.version, e.last_day)):
        used.setdefault(e.path, before)
        before = max(before, e.highest_key)
    days = spark.createDataFrame([(e.last_day, used[e.path]) for e in entries if e.path in used], f"{CHANGED_ON} date, _used bigint")
    replacing = changes.select(key, CHANGED_ON).where(F.col(key) <= max(used.values())).join(F.broadcast(days), CHANGED_ON).where(
        F.col(key) <= F.col("_used")).groupBy(F.col(key).alias("_key")).agg(F.max(CHANGED_ON).alias("_last"))
    if small_enough(replacing):
        replacing = F.broadcast(replacing)
    kept = changes.join(replacing, (F.col(key) == F.col("_key")) & (F.col(CHANGED_ON) < F.col("_last")), "left_anti")
    return base.join(replacing, F.col(key) == F.col("_key"), "left_anti").unionByName(kept.select(*columns))


def count_current(spark: SparkSession, root: str) -> int:
    """How many rows the newest state has, by the ledger: those of the last whole table and those added since."""
    ledger, rows = read_ledger(spark, root), 0
    for e in [] if ledger is None else ledger.drop("landed").orderBy("version", "last_day", "kind").collect():
        rows = rows + e.rows_added if e.kind == CHANGES else spark.read.parquet(e.path).count()
    return rows


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every published change: rows as they were after the day ``CHANGED_ON``, ``ADDED`` if the day added them."""
    paths = read_ledger(spark, root).where(F.col("kind") == CHANGES).select("path").distinct().collect()
    return spark.read.parquet(*sorted(row.path for row in paths))


def _commit(spark: SparkSession, root: str, rows: list[dict]) -> None:
    """Append rows to the ledger; this makes what they describe visible."""
    names = StructType.fromDDL(LEDGER_SCHEMA).names
    committed = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    values = [tuple({"committed_at": committed, **row}.get(name) for name in names) for row in rows]
    spark.createDataFrame(values, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(_ledger(root))


def publish(df: DataFrame, root: str, last_day: dt.date | None = None, note: str = "",
            before_commit=None, landed: dict | None = None, key: str | None = None, least_highest: int = 0) -> int:
    """Write ``df`` as the next version of the table at ``root`` and record it.

    With ``key`` the ledger goes on recording the highest key ever used, ``least_highest`` so far.

    ``before_commit`` is called after the data is written and before the
    ledger row is appended (used to exercise interrupted runs).
    """
    spark = df.sparkSession
    entry = latest_entry(spark, root)
    version = 1 if entry is None else entry.version + 1
    path = f"{root}/data/v={version:08d}"
    df.write.mode("overwrite").parquet(path)
    if before_commit is not None:
        before_commit(version)
    highest = max(spark.read.parquet(path).agg(F.max(key)).first()[0] or 0, least_highest) if key else None
    _commit(spark, root, [{"version": version, "path": path, "last_day": last_day, "note": note, "kind": WHOLE,
                           "key": key, "landed": landed, "highest_key": highest}])
    return version


def publish_days(changes: DataFrame, root: str, key: str, days: list[dt.date], started: dt.datetime,
                 note: str = "", before_commit=None, landed: dict | None = None) -> list[tuple]:
    """Publish the table as it stood after each of ``days``, storing only the rows that each day changed.

    ``changes`` holds each changed row as it was after the day ``CHANGED_ON``;
    ``key`` tells rows apart, ``ADDED`` marks those that the day added, and
    ``LATEST`` the last state of each row.  All days become readable at once.  Returns ``(day, rows added, rows updated)``.
    """
    spark = changes.sparkSession
    entry = latest_entry(spark, root)
    version = 1 if entry is None else entry.version + 1
    path = f"{root}/data/v={version:08d}"
    changes.write.mode("overwrite").option("compression", "zstd").parquet(path)
    written = spark.read.parquet(path)
    per_day = {r[CHANGED_ON]: r for r in written.groupBy(CHANGED_ON).agg(
        F.count_if(ADDED).alias("added"), F.count_if(~F.col(ADDED)).alias("updated"), F.max(key).alias("highest")).collect()}
    counts = [(day, per_day[day].added, per_day[day].updated) if day in per_day else (day, 0, 0) for day in days]
    if before_commit is not None:
        before_commit(version)
    highest = max([r.highest for r in per_day.values()] + [(entry and entry.highest_key) or 0])
    _commit(spark, root, [
        {"version": version, "path": path, "last_day": day, "note": note, "kind": CHANGES, "key": key, "rows_added": added,
         "rows_updated": updated, "started_at": started, "highest_key": highest, "landed": landed if day == days[-1] else None}
        for day, added, updated in counts])
    return counts


def compact(spark: SparkSession, root: str) -> bool:
    """Store the newest state as a whole table, once the changes since the last one outnumber its rows.

    Each row is then rewritten a bounded number of times on average, however many days are published.
    Without a whole table the first folder of changes serves as one.
    """
    newest, sizes, whole = latest_entry(spark, root), {}, None
    for e in read_ledger(spark, root).drop("landed").orderBy("version", "last_day", "kind").collect():
        if e.kind == CHANGES:
            sizes[e.path] = sizes.get(e.path, 0) + e.rows_added + e.rows_updated
        else:
            sizes, whole = {}, e.path
    base = spark.read.parquet(whole).count() if whole else sizes.pop(min(sizes), 0)
    if sum(sizes.values()) <= base:
        return False
    path = f"{root}/whole/v={newest.version:08d}"
    read_current(spark, root).write.mode("overwrite").option("compression", "zstd").parquet(path)
    _commit(spark, root, [{**newest.asDict(), "path": path, "kind": WHOLE, "note": "compacted"}])
    return True
