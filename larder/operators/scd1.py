"""Type 1 dimension loads: overwrite in place, keep a stable surrogate key.

``scd1_apply`` applies any number of daily loads at once.  For each business
key the events (one row per key and load day) are folded by a single
aggregation: the first day supplies insert-only values and the insert date,
the last day supplies the overwritten values and the update date.  The result
equals applying the days one by one:

* a matched key takes the last day's values for the updated columns and keeps
  its surrogate key, insert-only columns and ``DATA_DATE``;
* a new key gets the next surrogate key in (first load day, business key)
  order, i.e. the previous maximum plus its rank among that day's new keys;
* keys absent from every load are untouched; nothing is deleted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from larder.operators.joins import small_enough
from larder.operators.keys import assign_sequence, max_key
from larder.sinks.publish import ADDED, CHANGED_ON, LATEST

DAY = "_day"


@dataclass(frozen=True)
class Scd1Spec:
    """What a type 1 dimension looks like and how a load changes it."""

    job_name: str
    surrogate_key: str
    business_key: str
    update_columns: tuple[str, ...]
    insert_only_columns: tuple[str, ...] = ()
    insert_source_id: str = "LKP_FILE"
    update_source_id: str | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        return ((self.surrogate_key, self.business_key) + self.insert_only_columns + self.update_columns
                + ("SOURCE_ID", "DATA_DATE", "UPDATE_DATE"))


def empty_target(spark, spec: Scd1Spec, attribute_types: dict[str, str]) -> DataFrame:
    fields = [f"{spec.surrogate_key} bigint", f"{spec.business_key} {attribute_types[spec.business_key]}"]
    fields += [f"{c} {attribute_types[c]}" for c in spec.insert_only_columns + spec.update_columns]
    fields += ["SOURCE_ID string", "DATA_DATE date", "UPDATE_DATE date"]
    return spark.createDataFrame([], ", ".join(fields))


def scd1_apply(target: DataFrame, events: DataFrame, spec: Scd1Spec,
               split_untouched: bool = True) -> tuple[DataFrame, DataFrame]:
    """Apply loads to ``target``.

    ``events`` holds the business key, ``_day`` (load date) and the source
    values under their dimension names, one row per key and day.  Returns the
    next table state and per-day counts (``_day``, ``ROWS_INSERTED``,
    ``ROWS_UPDATED``); a key is updated on every load that sees it after it
    exists, whether or not a value changed.
    """
    bk, sk = spec.business_key, spec.surrogate_key
    folded = (events.where(F.col(bk).isNotNull()).groupBy(bk).agg(
        F.min(DAY).alias("_first_day"),
        F.max(DAY).alias("_last_day"),
        F.max(F.struct(F.col(DAY), *[F.col(c) for c in spec.update_columns])).alias("_last"),
        F.min(F.struct(F.col(DAY), *[F.col(c) for c in spec.insert_only_columns])).alias("_first")))
    start = max_key(target, sk)
    untouched = None
    if split_untouched:
        # When the loaded keys are few, rows of other keys are set aside with a
        # broadcast anti-join, so only the touched rows meet the events.
        touched = folded.select(bk)
        if small_enough(touched):
            touched = F.broadcast(touched)
            untouched = target.join(touched, bk, "left_anti")
            target = target.join(touched, bk, "left_semi")
    tgt = target.select(*[F.col(c).alias(f"_t_{c}") for c in spec.columns]).withColumn("_in_target", F.lit(True))
    both = tgt.join(folded, tgt[f"_t_{bk}"] == folded[bk], "full_outer")
    new = F.col("_in_target").isNull()

    def pick(c: str) -> F.Column:
        if c in spec.update_columns:
            return F.when(F.col("_first_day").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(f"_t_{c}"))
        return F.when(new, F.col(f"_first.{c}")).otherwise(F.col(f"_t_{c}"))

    if spec.update_source_id is None:
        source_id = F.when(new, F.lit(spec.insert_source_id)).otherwise(F.col("_t_SOURCE_ID"))
    else:
        source_id = (F.when(new & (F.col("_last_day") == F.col("_first_day")), F.lit(spec.insert_source_id))
                     .when(F.col("_first_day").isNotNull(), F.lit(spec.update_source_id))
                     .otherwise(F.col("_t_SOURCE_ID")))
    state = both.select(
        F.col(f"_t_{sk}").alias(sk),
        F.coalesce(F.col(f"_t_{bk}"), F.col(bk)).alias(bk),
        *[pick(c).alias(c) for c in spec.insert_only_columns + spec.update_columns],
        source_id.alias("SOURCE_ID"),
        F.when(new, F.col("_first_day")).otherwise(F.col("_t_DATA_DATE")).alias("DATA_DATE"),
        F.when(F.col("_first_day").isNotNull(), F.col("_last_day")).otherwise(F.col("_t_UPDATE_DATE"))
        .alias("UPDATE_DATE"),
        new.alias("_new"), F.col("_first_day"),
    )
    kept = state.where(~F.col("_new")).drop("_new", "_first_day")
    fresh = assign_sequence(state.where(F.col("_new")).drop(sk), ["_first_day", bk], start, sk)
    next_state = kept.unionByName(fresh.drop("_new", "_first_day")).select(*spec.columns)
    if untouched is not None:
        next_state = next_state.unionByName(untouched.select(*spec.columns))

    firsts = both.where(F.col("_first_day").isNotNull()).select(
        F.col(bk).alias("_k"), F.col("_first_day"), new.alias("_was_new"))
    day_counts = (events.where(F.col(bk).isNotNull()).select(F.col(bk).alias("_k"), DAY)
                  .join(firsts, "_k", "inner")
                  .groupBy(DAY).agg(
                      F.count_if(F.col("_was_new") & (F.col(DAY) == F.col("_first_day"))).alias("ROWS_INSERTED"),
                      F.count_if(~(F.col("_was_new") & (F.col(DAY) == F.col("_first_day")))).alias("ROWS_UPDATED")))
    return next_state, day_counts


def scd1_changes(target: DataFrame, events: DataFrame, spec: Scd1Spec) -> DataFrame:
    """The rows that each load changes, as they are after it, with their day, whether it added them, and which are the latest.

    The parameters are those of ``scd1_apply``.
    """
    bk = spec.business_key
    state, _ = scd1_apply(target, events, spec, split_untouched=False)
    kept = state.select(spec.surrogate_key, bk, *spec.insert_only_columns, "SOURCE_ID", "DATA_DATE",
                        F.col("UPDATE_DATE").alias("_until"))
    changed = events.select(bk, DAY, *spec.update_columns).join(kept, bk)
    added = F.col("DATA_DATE") == F.col(DAY)
    if spec.update_source_id is not None:
        changed = changed.withColumn("SOURCE_ID", F.when(added, spec.insert_source_id).otherwise(spec.update_source_id))
    return changed.withColumn("UPDATE_DATE", F.col(DAY)).select(
        *spec.columns, F.col(DAY).alias(CHANGED_ON), added.alias(ADDED), (F.col(DAY) == F.col("_until")).alias(LATEST))
