"""Type 2 dimension loads: keep history as versions with validity intervals.

``scd2_apply`` applies any number of daily loads at once and gives the same
table as applying them day by day.  Each business key's active row and its
events (one per load day) are ordered by day in one window pass, partitioned
by the business key:

* an event whose tracked values differ from the previous row's starts a new
  version; the version it replaces is closed on that day (``END`` and
  ``UPDATE_DATE`` = the day, ``CHANGE_INFO`` 'U');
* an event with no tracked change overwrites the pass-through columns and the
  update date of the active version in place;
* a new version gets the previous maximum surrogate key plus its rank by
  (load day, business key), ``VERSION_NUM`` one more than the version it
  replaces (1 for a new key), and inherits the key's ``DATA_DATE``.

Closed history never enters the window.  When the keys touched by the load
are few enough, untouched active rows are split off with a broadcast
semi-join, so a daily load shuffles only the rows it changes.  The versions
are stored in the shared folder before they are numbered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from larder.operators.joins import small_enough
from larder.operators.keys import assign_sequence, max_key
from larder.session import run_folder
from larder.sinks.publish import ADDED, CHANGED_ON, LATEST

DAY = "_day"


@dataclass(frozen=True)
class Scd2Spec:
    job_name: str
    surrogate_key: str
    business_keys: tuple[str, ...]
    tracked: tuple[str, ...]
    text_tracked: tuple[str, ...]
    pass_through: tuple[str, ...]
    source_id: str
    # Business keys by which events come placed; touched rows are then placed likewise, and events need not move again.
    placed_by: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return ((self.surrogate_key,) + self.business_keys + self.tracked + self.pass_through
                + ("SOURCE_ID", "DATA_DATE", "UPDATE_DATE", "BEGIN_EFFECTIVE_DATE", "END_EFFECTIVE_DATE",
                   "VERSION_NUM", "CHANGE_INFO"))


class BackdatedLoadError(ValueError):
    """A load day not later than the last day already applied."""


def _same_tracked(spec: Scd2Spec, before: str) -> Column:
    same = F.lit(True)
    for c in spec.tracked:
        a, b = F.col(c), F.col(f"{before}.{c}")
        if c in spec.text_tracked:
            # An empty string and NULL are the same text.
            a, b = F.coalesce(a, F.lit("")), F.coalesce(b, F.lit(""))
        same = same & a.eqNullSafe(b)
    return same


def _ordered_rows(active: DataFrame, events: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Active rows and events (``_event``), compared with the row before them by key and day.

    ``_begins`` marks events that begin a version, ``_updates`` those that close or update a row.
    """
    keys, sk = list(spec.business_keys), spec.surrogate_key
    state = F.struct(F.col(sk).alias("key"), F.col("VERSION_NUM").alias("version"), F.col("DATA_DATE").alias("data"),
                     F.col("UPDATE_DATE").alias("updated"), F.col("CHANGE_INFO").alias("info"))
    state_rows = active.select(*keys, F.lit(False).alias("_event"), F.col("BEGIN_EFFECTIVE_DATE").alias(DAY),
                               *spec.tracked, *spec.pass_through, state.alias("_state"))
    event_rows = events.select(*keys, F.lit(True).alias("_event"), DAY, *spec.tracked, *spec.pass_through)
    rows = state_rows.unionByName(event_rows, allowMissingColumns=True)

    by_key = Window.partitionBy(*keys).orderBy("_event", DAY)
    rows = rows.withColumn("_before", F.lag(F.struct(*spec.tracked)).over(by_key))
    known = F.col("_before").isNotNull()
    return rows.withColumn("_begins", F.col("_event") & (~known | ~_same_tracked(spec, "_before"))).withColumn(
        "_updates", F.col("_event") & known).drop("_before")


def _folded_versions(rows: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Ordered rows with the version that each belongs to, as it is after them; ``_last`` marks a version's last row.

    Its surrogate key is NULL if it is new.  The rows are already sorted by key, so nothing is grouped or sorted again.
    """
    keys, sk = list(spec.business_keys), spec.surrogate_key
    by_key = Window.partitionBy(*keys).orderBy("_event", DAY)
    so_far = by_key.rowsBetween(Window.unboundedPreceding, 0)
    # Tracked values come from a version's first row, pass-through values from its last one.
    head = F.when(F.col("_begins") | ~F.col("_event"), F.struct(DAY, *spec.tracked))
    rows = rows.select(
        *keys, "_event", "_begins", "_updates", DAY, *spec.pass_through,
        F.last(head, ignorenulls=True).over(so_far).alias("_head"),
        F.sum(F.col("_begins").cast("int")).over(so_far).alias("_number"),
        F.first("_state").over(so_far).alias("_state"), F.first(DAY).over(so_far).alias("_first_day"),
        F.lead(F.struct("_begins", DAY)).over(by_key).alias("_next"))
    in_state = F.col("_number") == 0
    end = F.when(F.col("_next._begins"), F.col(f"_next.{DAY}"))
    return rows.select(
        *keys, "_event", "_begins", "_updates", DAY, F.when(in_state, F.col("_state.key")).alias(sk),
        *[F.col(f"_head.{c}").alias(c) for c in spec.tracked], *spec.pass_through,
        F.coalesce("_state.data", "_first_day").alias("DATA_DATE"),
        F.when(F.col("_event"), F.col(DAY)).otherwise(F.col("_state.updated")).alias("UPDATE_DATE"),
        F.col(f"_head.{DAY}").alias("BEGIN_EFFECTIVE_DATE"), end.alias("END_EFFECTIVE_DATE"),
        F.when(in_state, F.col("_state.version")).otherwise(
            F.coalesce("_state.version", F.lit(0)) + F.col("_number")).cast("int").alias("VERSION_NUM"),
        F.coalesce(F.when(in_state, F.col("_state.info")), F.lit("I")).alias("CHANGE_INFO"),
        (F.col("_next").isNull() | F.col("_next._begins")).alias("_last"))


def _numbered(rows: DataFrame, spec: Scd2Spec, start, first: str | None = None) -> DataFrame:
    """``rows`` with surrogate keys after ``start`` for new versions; ``first`` marks one row of each, if they have several."""
    keys, sk = list(spec.business_keys), spec.surrogate_key
    # Counting and numbering read the versions several times; what leads to them runs once.
    path = f"{run_folder(rows.sparkSession, 'versions')}/rows"
    rows.write.option("compression", "zstd").parquet(path)
    rows = rows.sparkSession.read.schema(rows.schema).parquet(path)
    kept = rows.where(F.col(sk).isNotNull())
    fresh = assign_sequence(rows.where(F.col(sk).isNull()).drop(sk), ["BEGIN_EFFECTIVE_DATE", *keys], start, sk, first=first)
    # All have the same source, so it need not move with them.
    return kept.unionByName(fresh).withColumn("SOURCE_ID", F.lit(spec.source_id))


def _touched_rows(active: DataFrame, landed: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Active rows whose key has landed again; only keys move to find them, unless they are many."""
    keys = list(spec.business_keys)
    path = f"{run_folder(active.sparkSession, 'touched')}/keys"
    active.select(*keys).join(landed, keys, "left_semi").write.parquet(path)
    touched = active.sparkSession.read.schema(active.select(*keys).schema).parquet(path)
    rows = active.join(F.broadcast(touched) if small_enough(touched) else touched, keys, "left_semi")
    return rows.repartition(*spec.placed_by) if spec.placed_by else rows


def scd2_changes(target: DataFrame, events: DataFrame, spec: Scd2Spec, highest: int = 0,
                 landed: DataFrame | None = None) -> DataFrame:
    """The rows that each load changes, as they are after it, with their day, whether it added them, and which are the latest.

    ``highest`` is the highest surrogate key ever used.  ``landed`` holds the business keys of all events, and may
    hold more, where they can be read without working out the events.  For the rest see ``scd2_apply``.
    """
    active = _touched_rows(target.where(F.col("END_EFFECTIVE_DATE").isNull()),
                           events.select(*spec.business_keys) if landed is None else landed, spec)
    rows = _folded_versions(_ordered_rows(active, events, spec), spec).where(F.col("_event") | F.col("END_EFFECTIVE_DATE").isNotNull())
    rows = _numbered(rows.drop("_updates", "UPDATE_DATE"), spec, highest, first="_begins")
    # An event changes its version; where the next version begins, the one before it is closed as well.
    ended = F.col("END_EFFECTIVE_DATE").isNotNull()
    both, event, end = [F.array(*[F.lit(closes) for closes in closing]) for closing in ((False, True), (False,), (True,))]
    changed = rows.withColumn("_closes", F.explode(F.when(F.col("_event") & ended, both).when(F.col("_event"), event).otherwise(end)))
    closes = F.col("_closes")
    changed = changed.withColumn("_latest_row", closes | (F.col("_last") & ~ended)).withColumn(
        "UPDATE_DATE", F.when(closes, F.col("END_EFFECTIVE_DATE")).otherwise(F.col(DAY))).withColumn(
        "END_EFFECTIVE_DATE", F.when(closes, F.col("END_EFFECTIVE_DATE"))).withColumn(
        "CHANGE_INFO", F.when(closes, F.lit("U")).otherwise(F.col("CHANGE_INFO")))
    return changed.select(*spec.columns, F.col("UPDATE_DATE").alias(CHANGED_ON),
                          (F.col("BEGIN_EFFECTIVE_DATE") == F.col("UPDATE_DATE")).alias(ADDED), F.col("_latest_row").alias(LATEST))


def scd2_apply(target: DataFrame, events: DataFrame, spec: Scd2Spec,
               split_untouched: bool = True) -> tuple[DataFrame, DataFrame]:
    """Apply loads to ``target``.

    ``events``: business keys, ``_day``, tracked and pass-through columns; one
    row per key and day, all days later than anything in ``target``.
    Returns the next table state and per-day counts (``_day``,
    ``ROWS_INSERTED`` = new versions, ``ROWS_UPDATED`` = rows closed plus rows
    updated in place).
    """
    keys = list(spec.business_keys)
    sk = spec.surrogate_key
    active = target.where(F.col("END_EFFECTIVE_DATE").isNull())
    closed = target.where(F.col("END_EFFECTIVE_DATE").isNotNull())
    untouched = None
    if split_untouched:
        touched_keys = events.select(*keys).distinct()
        if small_enough(touched_keys):
            touched_keys = F.broadcast(touched_keys)
            untouched = active.join(touched_keys, keys, "left_anti")
            active = active.join(touched_keys, keys, "left_semi")

    rows = _ordered_rows(active, events, spec)
    counts = (rows.where("_event").groupBy(DAY).agg(
        F.count_if(F.col("_begins")).alias("ROWS_INSERTED"),
        F.count_if(F.col("_updates")).alias("ROWS_UPDATED")))

    ended = F.col("END_EFFECTIVE_DATE").isNotNull()
    versions = _folded_versions(rows, spec).where("_last").drop("_event", "_begins", "_updates", DAY, "_last").withColumn(
        "UPDATE_DATE", F.when(ended, F.col("END_EFFECTIVE_DATE")).otherwise(F.col("UPDATE_DATE"))).withColumn(
        "CHANGE_INFO", F.when(ended, F.lit("U")).otherwise(F.col("CHANGE_INFO")))
    versions = _numbered(versions, spec, max_key(target, sk))
    out = closed.select(*spec.columns).unionByName(versions.select(*spec.columns))
    if untouched is not None:
        out = out.unionByName(untouched.select(*spec.columns))
    return out, counts


def current_rows(dim: DataFrame) -> DataFrame:
    """Active versions: no end date yet."""
    return dim.where(F.col("END_EFFECTIVE_DATE").isNull())


def rows_as_of(dim: DataFrame, day) -> DataFrame:
    """The version valid on ``day``: begun on or before it and not yet ended.

    A version closed on the day it began is never valid.
    """
    d = F.lit(day).cast("date") if not isinstance(day, Column) else day
    return dim.where((F.col("BEGIN_EFFECTIVE_DATE") <= d)
                     & (F.col("END_EFFECTIVE_DATE").isNull() | (d < F.col("END_EFFECTIVE_DATE"))))
