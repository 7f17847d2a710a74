"""Load jobs: apply events to a published dimension, publish the next version, audit.

A job reads the dimension's current state from its ledger, refuses load
days that are not later than the last day already applied, and publishes one
readable state for each new day, storing only the rows that the day changed
(``scd1_changes`` / ``scd2_changes``).  SUCCESS rows follow the ledger commit; a
run stopped between the two is completed by the next one.  So a run stopped at
any point and started again leaves exactly one SUCCESS row per load day and a
dimension equal to an uninterrupted run.  A failure appends a FAILED row, leaves
the published state untouched and re-raises.

Many days can be computed and committed together (``batch="month"``,
``"quarter"``, ``"year"`` or ``"all"``), with the same states as loading each day
by itself (``batch="day"``).

The ledger remembers how many source rows each day had.  Rows that land for a
day after its load are reported by a LATE audit row; ``backfill_orders`` takes
those of order lines in.
"""

from __future__ import annotations

import datetime as dt
import itertools
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.operators.joins import small_enough
from larder.operators.keys import DEFAULT_SPAN, assign_sequence
from larder.operators.scd1 import DAY, Scd1Spec, scd1_changes
from larder.operators.scd2 import BackdatedLoadError, scd2_apply, scd2_changes
from larder.plans import dimensions as dims
from larder.plans.validation import accepted_rows
from larder.sinks import audit
from larder.sinks.publish import (CHANGES, compact, count_current, latest_entry, publish, publish_days, read_current,
                                  read_ledger)


class ContradictionError(ValueError):
    """A delivery gives one key several rows, and nothing tells which is right."""


@dataclass(frozen=True)
class Warehouse:
    """Where a run keeps its published dimensions and its audit log."""

    root: str

    def dim(self, name: str) -> str:
        return f"{self.root}/dims/{name.lower()}"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit"

    @property
    def facts(self) -> str:
        return f"{self.root}/facts"


@dataclass
class LoadResult:
    job_name: str
    inserted: int
    updated: int
    final_rows: int
    days: list


@dataclass(frozen=True)
class Run:
    """What audit rows say about the run that wrote them."""

    id: str = ""
    pipeline: str = ""


def settle_audit(spark: SparkSession, wh: Warehouse, job: str, name: str, run: Run = Run()) -> None:
    """Append a SUCCESS row for every published day of ``name`` that has none yet."""
    ledger = read_ledger(spark, wh.dim(name))
    if ledger is None:
        return
    known = audit.read_audit(spark, wh.audit).where(
        (F.col("JOB_NAME") == job) & (F.col("STATUS") == "SUCCESS")).select("LOAD_DATE")
    missing = ledger.where(F.col("kind") == CHANGES).join(known, F.col("last_day") == F.col("LOAD_DATE"), "left_anti").collect()
    audit.append_rows(spark, wh.audit, [
        {"JOB_NAME": job, "LOAD_DATE": e.last_day, "START_TIME": e.started_at, "END_TIME": e.committed_at,
         "ROWS_INSERTED": e.rows_added, "ROWS_UPDATED": e.rows_updated, "STATUS": "SUCCESS", "RUN_ID": run.id,
         "PIPELINE_NAME": run.pipeline, "TABLE_NAME": audit.table_name(name)} for e in missing])


def late_days(entry, landed: dict) -> dict:
    """Rows that landed for each day after the day was loaded, as far as counts tell."""
    if entry is None or entry.last_day is None or entry.landed is None:
        return {}
    return {day: rows - entry.landed.get(day, 0) for day, rows in sorted(landed.items())
            if day <= entry.last_day and rows > entry.landed.get(day, 0)}


def _report_late(spark, wh: Warehouse, job: str, name: str, entry, landed: dict, run: Run) -> None:
    now = audit.now()
    audit.append_rows(spark, wh.audit, [
        {"JOB_NAME": job, "LOAD_DATE": day, "START_TIME": now, "END_TIME": now, "ROWS_INSERTED": 0, "ROWS_UPDATED": 0,
         "STATUS": "LATE", "ERROR_MESSAGE": f"{rows} rows landed after this day was loaded and are not in the dimension yet",
         "RUN_ID": run.id, "PIPELINE_NAME": run.pipeline, "TABLE_NAME": audit.table_name(name)}
        for day, rows in late_days(entry, landed).items()])


def _landed_by(entry, landed: dict, last: dt.date) -> dict:
    """What the ledger records: late rows stay unrecorded until they are taken in."""
    known = {} if entry is None else entry.landed or {}
    return {**{day: rows for day, rows in landed.items() if day <= last}, **known}


def _guard(entry, first_day, job):
    if entry is not None and entry.last_day is not None and first_day <= entry.last_day:
        raise BackdatedLoadError(
            f"{job}: load day {first_day} is not after the last loaded day {entry.last_day}")


def _batches(days: list, batch: str):
    days = sorted(days)
    if batch == "all":
        return [days] if days else []
    if batch == "day":
        return [[d] for d in days]
    if batch == "month":
        return [list(g) for _, g in itertools.groupby(days, key=lambda d: (d.year, d.month))]
    if batch == "quarter":
        return [list(g) for _, g in itertools.groupby(days, key=lambda d: (d.year, (d.month - 1) // 3))]
    if batch == "year":
        return [list(g) for _, g in itertools.groupby(days, key=lambda d: d.year)]
    raise ValueError(f"unknown batch size {batch!r}")


def _load_days(spark: SparkSession, wh: Warehouse, spec, name: str, days: list, batch: str, landed: dict, run: Run,
               changes_of, before_commit=None) -> LoadResult:
    """Publish ``days`` in batches; ``changes_of(entry, target, batch)`` gives the changed rows."""
    root, inserted, updated = wh.dim(name), 0, 0
    settle_audit(spark, wh, spec.job_name, name, run)
    for chunk in _batches(days, batch):
        started = audit.now()
        try:
            entry = latest_entry(spark, root)
            _guard(entry, chunk[0], spec.job_name)
            changes = dims.ordered(changes_of(entry, read_current(spark, root), chunk), name, spec.columns)
            counts = publish_days(changes, root, spec.surrogate_key, chunk, started, spec.job_name, before_commit,
                                  _landed_by(entry, landed, chunk[-1]))
        except Exception as exc:
            audit.append_failure(spark, wh.audit, spec.job_name, chunk[0], started, str(exc), run.id, run.pipeline,
                                 audit.table_name(name))
            raise
        settle_audit(spark, wh, spec.job_name, name, run)
        compact(spark, root)
        inserted += sum(added for _, added, _ in counts)
        updated += sum(changed for _, _, changed in counts)
    return LoadResult(spec.job_name, inserted, updated, count_current(spark, root), days)


def run_scd1_load(spark: SparkSession, wh: Warehouse, spec: Scd1Spec, name: str, events: DataFrame,
                  batch: str = "all", run: Run = Run(), before_commit=None) -> LoadResult:
    """Load ``events`` (key, ``_day`` and values) into the type 1 dimension ``name``.

    Two rows for one key and day contradict each other, and the load is refused.
    """
    events = events.persist(StorageLevel.MEMORY_AND_DISK)
    started = audit.now()
    try:
        try:
            twice = events.where(F.col(spec.business_key).isNotNull()).groupBy(spec.business_key, DAY).count().where("count > 1")
            found = twice.orderBy(spec.business_key).limit(5).collect()
            if found:
                raise ContradictionError(f"{spec.job_name}: several rows for {spec.business_key} "
                                         + ", ".join(str(row[0]) for row in found))
            landed = {r[DAY]: r["count"] for r in events.groupBy(DAY).count().collect()}
        except Exception as exc:
            audit.append_failure(spark, wh.audit, spec.job_name, None, started, str(exc), run.id, run.pipeline,
                                 audit.table_name(name))
            raise
        entry = latest_entry(spark, wh.dim(name))
        _report_late(spark, wh, spec.job_name, name, entry, landed, run)
        days = sorted(day for day in landed if entry is None or entry.last_day is None or day > entry.last_day)

        def changes_of(entry, target, chunk):
            part = events.where(F.col(DAY).between(chunk[0], chunk[-1]))
            return scd1_changes(dims.empty_scd1(spark, spec) if target is None else target, part, spec)

        return _load_days(spark, wh, spec, name, days, batch, landed, run, changes_of, before_commit)
    finally:
        events.unpersist()


def run_order_load(spark: SparkSession, wh: Warehouse, folder: str, batch: str = "all",
                   days: list | None = None, run: Run = Run(), before_commit=None,
                   upto: dt.date | None = None) -> LoadResult:
    """Load landing days of order lines into the order dimension, resuming after the last loaded day.

    ``days`` asks for specific days; a day not after the last loaded day is
    refused with ``BackdatedLoadError`` and a FAILED audit row.
    """
    spec, entry = dims.ORDER, latest_entry(spark, wh.dim("ORDER"))
    landed = {r[DAY]: r["rows"] for r in dims.order_load_days(spark, folder).collect()}
    if days is None:
        _report_late(spark, wh, spec.job_name, "ORDER", entry, landed, run)
        days = sorted(day for day in landed if (entry is None or day > entry.last_day) and (upto is None or day <= upto))

    def changes_of(entry, target, chunk):
        if entry is None:
            return scd2_changes(dims.empty_order_dim(spark), dims.order_events(spark, folder, upto=chunk[-1]), spec)
        return scd2_changes(target, dims.order_events(spark, folder, after=entry.last_day, upto=chunk[-1]), spec,
                            entry.highest_key, dims.landed_line_keys(spark, folder, entry.last_day, chunk[-1]))

    return _load_days(spark, wh, spec, "ORDER", days, batch, landed, run, changes_of, before_commit)


BACKFILL_JOB = "backfill_dim_order"


def backfill_orders(spark: SparkSession, wh: Warehouse, folder: str, run: Run = Run()) -> dict:
    """Take in order lines that landed for a day after its load; the late rows of each day.

    The history of every line key that landed on such a day is built anew.
    Versions that were there before, told by line key and first day, keep their
    surrogate keys; keys of versions that vanish are not used again.  The old
    dimension stays readable until the corrected one is published.
    """
    root, started = wh.dim("ORDER"), audit.now()
    entry = latest_entry(spark, root)
    landed = {r[DAY]: r["rows"] for r in dims.order_load_days(spark, folder).collect()}
    late = late_days(entry, landed)
    if not late:
        return late
    lines = accepted_rows(spark, folder, "order_details")
    touched = lines.where(F.to_date("data_date").isin(list(late))).select("order_detail_code", "order_number").distinct()
    # Late lines are mostly few, and then only their keys move to tell which rows they concern.
    if small_enough(touched):
        touched = F.broadcast(touched)
    old, keys = read_current(spark, root), list(dims.ORDER.business_keys)
    events = dims.order_events(spark, folder, upto=entry.last_day, keys=touched)
    rebuilt, _ = scd2_apply(dims.empty_order_dim(spark), events, dims.ORDER, split_untouched=False)
    version = [*keys, "BEGIN_EFFECTIVE_DATE"]
    matched = rebuilt.drop("ORDER_KEY").join(old.select(*version, "ORDER_KEY"), version, "left")
    # A leading column that follows the order of the line codes keeps the numbering's groups large.
    fresh = matched.where("ORDER_KEY is null").drop("ORDER_KEY").withColumn("_span", F.floor(F.col(keys[0]) / DEFAULT_SPAN))
    fresh = assign_sequence(fresh, ["_span", *version], entry.highest_key, "ORDER_KEY")
    others = old.join(touched, [old[k] == touched[k.lower()] for k in keys], "left_anti")
    columns = dims.OUTPUT_ORDER["ORDER"]
    corrected = others.select(*columns).unionByName(matched.where("ORDER_KEY is not null").select(*columns)).unionByName(
        fresh.select(*columns))
    known = {**entry.landed, **{day: landed[day] for day in late}}
    publish(corrected, root, entry.last_day, BACKFILL_JOB, landed=known, key="ORDER_KEY", least_highest=entry.highest_key)
    ended = audit.now()
    audit.append_rows(spark, wh.audit, [
        {"JOB_NAME": BACKFILL_JOB, "LOAD_DATE": day, "START_TIME": started, "END_TIME": ended, "ROWS_INSERTED": rows,
         "ROWS_UPDATED": 0, "STATUS": "SUCCESS", "RUN_ID": run.id, "PIPELINE_NAME": run.pipeline,
         "TABLE_NAME": audit.table_name("ORDER")} for day, rows in late.items()])
    return late


def run_product_load(spark: SparkSession, wh: Warehouse, folder: str, batch: str = "all",
                     run: Run = Run(), upto: dt.date | None = None) -> LoadResult:
    """Load accepted product extracts, named from the published product name dimension."""
    names = read_current(spark, wh.dim("PRODUCT_NAME"))
    if names is None:
        raise LookupError("the product name dimension must be loaded before the products")
    events = dims.product_events(spark, folder, names)
    if upto is not None:
        events = events.where(F.col(DAY) <= F.lit(upto))
    return run_scd1_load(spark, wh, dims.PRODUCT, "PRODUCT", events, batch, run)


LOOKUP_LOADS = (
    ("COUNTRY", dims.COUNTRY, "load_dim_country"),
    ("RETURN_REASON", dims.RETURN_REASON, "load_dim_return_reason"),
    ("ORDER_METHOD", dims.ORDER_METHOD, "load_dim_order_method"),
    ("RETAILER", dims.RETAILER, "load_dim_retailer"),
    ("WAREHOUSE", dims.WAREHOUSE, "load_dim_warehouse"),
    ("PRODUCT_NAME", dims.PRODUCT_NAME, "load_dim_product_name"),
)


def lookup_events(spark: SparkSession, folder: str, name: str, load_date: dt.date = dims.DEFAULT_LOAD_DATE):
    builders = {
        "COUNTRY": lambda: dims.country_events(spark, folder, load_date),
        "RETURN_REASON": lambda: dims.return_reason_events(spark, folder, load_date),
        "ORDER_METHOD": lambda: dims.order_method_events(spark, folder, load_date),
        "RETAILER": lambda: dims.retailer_events(spark, folder),
        "WAREHOUSE": lambda: dims.warehouse_events(spark, folder),
        "PRODUCT_NAME": lambda: dims.product_name_events(spark, folder),
    }
    return builders[name]()


LOOKUP_RUN = "Lookup Load Ad-HOC"


def run_all_lookups(spark: SparkSession, wh: Warehouse, folder: str, run: Run = Run(),
                    load_date: dt.date = dims.DEFAULT_LOAD_DATE) -> list[tuple]:
    """Run the six lookup loads independently; a failure is logged and the others still run.

    Beside the rows of each load day, the audit log gets one row per load.
    Returns (job_name, status, rows_inserted, rows_updated, final_rows) per load.
    """
    out, log = [], []
    for name, spec, job in LOOKUP_LOADS:
        started, error = audit.now(), None
        try:
            res = run_scd1_load(spark, wh, spec, name, lookup_events(spark, folder, name, load_date), run=run)
            out.append((job, "SUCCESS", res.inserted, res.updated, res.final_rows))
        except Exception as exc:
            error, final = str(exc) or repr(exc), read_current(spark, wh.dim(name))
            out.append((job, "FAILED", 0, 0, 0 if final is None else final.count()))
        log.append({"JOB_NAME": LOOKUP_RUN, "LOAD_DATE": load_date, "START_TIME": started, "END_TIME": audit.now(),
                    "ROWS_INSERTED": out[-1][2], "ROWS_UPDATED": out[-1][3], "STATUS": out[-1][1], "ERROR_MESSAGE": error,
                    "RUN_ID": run.id, "PIPELINE_NAME": run.pipeline, "TABLE_NAME": audit.table_name(name)})
    audit.append_rows(spark, wh.audit, log)
    return out


def run_daily(spark: SparkSession, wh: Warehouse, folder: str, batch: str = "all", run: Run = Run()):
    """Product then order load for every pending landing day, batch by batch.

    The product names are loaded first.  Each batch loads the product dimension
    before the order dimension and publishes both before the next batch starts.
    Either way both dimensions are readable as of every day.
    """
    run_scd1_load(spark, wh, dims.PRODUCT_NAME, "PRODUCT_NAME", lookup_events(spark, folder, "PRODUCT_NAME"), run=run)
    prod_days = {r[DAY] for r in dims.product_load_days(spark, folder).collect()}
    order_days = {r[DAY] for r in dims.order_load_days(spark, folder).collect()}
    results = []
    for chunk in _batches(sorted(prod_days | order_days), batch):
        last = chunk[-1]
        if any(d in prod_days for d in chunk):
            results.append(run_product_load(spark, wh, folder, "all", run, upto=last))
        if any(d in order_days for d in chunk):
            results.append(run_order_load(spark, wh, folder, "all", run=run, upto=last))
    return results
