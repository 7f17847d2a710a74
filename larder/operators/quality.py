"""Row validation: declarative rules, reject reasons and single checks.

A rule set maps a rule kind to column names.  Every row is tagged with the
reason of the *last* rule it fails, in the fixed kind order below and then in
list order; rows failing nothing get a NULL reason.  Tagging is one
projection, so the accepted and rejected frames are two filters over the same
scan and no rule needs a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from larder.functions.dates import strict_date

REASON = "reject_reason"

# Rule kinds in evaluation order, with the reason each writes for a column.
RULE_MESSAGES = {
    "PK": "PK {c} is NULL",
    "FK": "FK {c} is NULL",
    "NotNull": "{c} is NULL",
    "NotNullOrZeroOrNegative": "{c} is NULL/<=0",
    "DATE": "DATE {c} invalid/NULL",
    "VALID_DATE": "DATE {c} invalid/NULL",
}


def _fails(kind: str, c: Column) -> Column:
    if kind == "NotNullOrZeroOrNegative":
        return ~F.coalesce(c > 0, F.lit(False))
    if kind == "VALID_DATE":
        return ~date_format_flag(c)
    # The key kinds and DATE only test for NULL: duplicates, orphans and
    # unparsable text pass.
    return c.isNull()


def reason_column(rules: Mapping[str, Sequence[str]]) -> Column:
    """The reason of the last failing rule, or NULL.

    Unknown rule kinds are ignored.  Messages use the upper-case column name.
    """
    checks = []
    for kind, template in RULE_MESSAGES.items():
        for name in rules.get(kind, ()):
            checks.append(F.when(_fails(kind, F.col(name)), F.lit(template.format(c=name.upper()))))
    if not checks:
        return F.lit(None).cast("string")
    return F.coalesce(*reversed(checks))


def tag_rows(df: DataFrame, rules: Mapping[str, Sequence[str]] | None) -> DataFrame:
    """All input columns plus ``reject_reason``; an existing reason column is replaced."""
    base = df.drop(REASON) if REASON in df.columns else df
    return base.withColumn(REASON, reason_column(rules or {}))


def split_tagged(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted without the reason column, rejected with it)."""
    good = tagged.filter(F.col(REASON).isNull()).drop(REASON)
    bad = tagged.filter(F.col(REASON).isNotNull())
    return good, bad


def apply_rules(df: DataFrame, rules: Mapping[str, Sequence[str]] | None) -> tuple[DataFrame, DataFrame]:
    """Validate ``df``: (accepted, rejected with ``reject_reason``)."""
    return split_tagged(tag_rows(df, rules))


def passes_all(rules: Mapping[str, Sequence[str]]) -> Column:
    """True when a row fails no rule, as plain comparisons the Parquet scan can apply."""
    cond = F.lit(True)
    for kind in RULE_MESSAGES:
        for name in rules.get(kind, ()):
            c = F.col(name)
            test = {"NotNullOrZeroOrNegative": c > 0, "VALID_DATE": date_format_flag(c)}.get(kind, c.isNotNull())
            cond = cond & test
    return cond


def accepted(df: DataFrame, rules: Mapping[str, Sequence[str]] | None) -> DataFrame:
    """Only the rows that fail no rule; the predicate is pushed down to the scan."""
    return df.filter(passes_all(rules or {}))


# --- single checks -------------------------------------------------------


def not_null_flag(c: Column) -> Column:
    return c.isNotNull()


def positive_flag(c: Column) -> Column:
    """Not NULL and greater than zero."""
    return F.coalesce(c > 0, F.lit(False))


def date_format_flag(text: Column) -> Column:
    """The text, untouched, is ``yyyy-MM-dd`` and a real date."""
    return F.coalesce(strict_date(text).isNotNull(), F.lit(False))


def check_primary_key(df: DataFrame, key: str, latest_by: str = "data_date",
                      flag: str = "is_good") -> DataFrame:
    """Flag one row per non-NULL key as good: the one with the greatest ``latest_by``.

    Every other row of the key, exact repeats included, and every row with a
    NULL key is flagged bad.  Ties on ``latest_by`` are broken by the remaining
    columns so the choice is deterministic.  NULL-key rows bypass the window,
    so they never pile up in one task.
    """
    others = [F.col(c).asc_nulls_last() for c in df.columns if c not in (key, latest_by)]
    w = Window.partitionBy(key).orderBy(F.col(latest_by).desc_nulls_last(), *others)
    keyed = df.where(F.col(key).isNotNull()).withColumn(flag, F.row_number().over(w) == 1)
    unkeyed = df.where(F.col(key).isNull()).withColumn(flag, F.lit(False))
    return keyed.unionByName(unkeyed)


def check_foreign_key(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                      flag: str = "has_parent") -> DataFrame:
    """Flag child rows whose key exists in the parent; NULL keys never match.

    The parent is reduced to its distinct non-NULL keys before the join, so
    repeated parents never multiply child rows.
    """
    keys = (parent.select(F.col(parent_col).alias("_parent_key"))
            .where(F.col("_parent_key").isNotNull()).distinct()
            .withColumn("_found", F.lit(True)))
    joined = child.join(keys, F.col(child_col) == F.col("_parent_key"), "left")
    return joined.select(*[child[c] for c in child.columns],
                         F.coalesce(F.col("_found"), F.lit(False)).alias(flag))


def fk_orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows with a non-NULL key that no parent row has."""
    keys = parent.select(F.col(parent_col).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return (child.where(F.col(child_col).isNotNull())
            .join(keys, F.col(child_col) == F.col("_parent_key"), "left_anti"))


def fk_inner_join(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Every matching child and parent pair, both sides' columns kept."""
    return child.join(parent, child[child_col] == parent[parent_col], "inner")


def outcome_counts(tagged: DataFrame, group_cols: Sequence[Column] = ()) -> DataFrame:
    """Rows per outcome ('accepted' or the reason), counting repeats."""
    outcome = F.coalesce(F.col(REASON), F.lit("accepted")).alias("outcome")
    return tagged.groupBy(*group_cols, outcome).agg(F.count(F.lit(1)).alias("row_count"))
