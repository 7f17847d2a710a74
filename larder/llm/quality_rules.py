"""Rule-based quality filtering with a short-circuit cascade.

Every rule rejects a document by one property of its text.  A sample of the
documents tells how long each rule takes and how many documents it rejects;
the cascade then asks the rules in the order of rejections per second, and a
document that one rule rejects is not shown to the next.  The order changes
the cost only: a document is kept when no rule rejects it.

NULL and empty texts have no words and are rejected.  Repeated rows are judged
alike.  Columns of the input named like a result column are replaced.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from larder.llm.text import bind, count_characters, repeated_window_words, words
from larder.sources.tables import read_table

SYMBOLS = "[#*$%&|<>]"
SAMPLE_SHARE = 0.01
SAMPLE_ROWS = 500
TRIES = 3


def measures(text: Column, tokens: Column) -> dict[str, Column]:
    """The measures of a text that the rules read, by name; ``tokens`` are its words."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    worded = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(tokens).cast("long"),
        "word_chars": F.length(F.array_join(tokens, "")).cast("long"),
        "n_symbols": count_characters(text, SYMBOLS),
        "n_dup_lines": F.when(F.size(lines) == F.size(F.array_distinct(lines)), 0)
                        .otherwise(F.size(worded) - F.size(F.array_distinct(worded))).cast("long"),
        "n_repeat_words": repeated_window_words(tokens),
    }


def base_failed(m: dict[str, Column]) -> Column:
    """Too short, or too much of the text repeats itself."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def rules(text: Column, tokens: Column, m: dict[str, Column]) -> dict[str, Column]:
    """For each rule, whether it rejects a text with these words and measures."""
    stutters = bind(tokens, lambda own: F.size(F.filter(own, lambda word, i: word == F.get(own, i - 1))))
    return {
        "too short or repetitive": base_failed(m),
        "more than one symbol in ten words": 10 * m["n_symbols"] > m["n_words"],
        "mostly repeated lines": 2 * m["n_dup_lines"] > F.size(F.split(text, "\n")),
        "words too long or too short": ~m["word_chars"].between(2 * m["n_words"], 15 * m["n_words"]),
        "more than three capitals in ten letters": 10 * count_characters(text, r"[\p{Lu}]") > 3 * m["word_chars"],
        "more than one word in five repeats its neighbour": 5 * stutters > m["n_words"],
    }


def rule_order(docs: DataFrame, text: str = "text", share: float = SAMPLE_SHARE, rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules by falling rejections per second, as estimated on a sample of ``docs``.

    The sample holds at most ``rows`` rows and only steers the order.
    """
    # Every rule reads the words, so splitting the texts is no rule's cost; nor is starting a job.
    sample = docs.select(F.col(text).alias("text")).sample(share, seed=1).limit(rows).withColumn("words", words(F.col("text"))).cache()
    column, tokens = F.col("text"), F.col("words")
    rejecting = rules(column, tokens, measures(column, tokens))
    rejected = sample.agg(*[F.count_if(rejects).alias(name) for name, rejects in rejecting.items()]).first().asDict()
    base = scan_seconds(sample, F.size(tokens) < 0) if any(rejected.values()) else 0
    cost = {name: max(scan_seconds(sample, rejecting[name]) - base, base / 20) for name, n in rejected.items() if n}
    sample.unpersist()
    return sorted(rejected, key=lambda name: rejected[name] / cost[name] if name in cost else 0, reverse=True)


def scan_seconds(sample: DataFrame, condition: Column) -> float:
    """The time to ask ``condition`` of every row; the fastest try is the one that other work disturbed least."""
    scan, times = sample.agg(F.count_if(condition)), []
    for _ in range(TRIES):
        start = time.perf_counter()
        scan.collect()
        times.append(time.perf_counter() - start)
    return min(times)


def cascade(rejecting: dict[str, Column], order: list[str]) -> Column:
    """Whether a rule rejects, asking them in ``order`` up to the first that does."""
    verdict = F
    for name in order or rejecting:
        verdict = verdict.when(F.coalesce(rejecting[name], F.lit(False)), True)
    return verdict.otherwise(False)


def rejection(text: Column, order: list[str]) -> Column:
    """The cascade over a text alone; a measure is taken when a rule asks for it."""
    return bind(words(text), lambda own: cascade(rules(text, own, measures(text, own)), order))


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures, ``base_failed`` and ``kept``."""
    held = "_" + max([*docs.columns, "words"], key=len)  # longer than any column's name
    column, tokens = F.col(text), F.col(held)
    measured = docs.withColumn(held, words(column)).withColumns(measures(column, tokens))
    m = {name: F.col(name) for name in measures(column, tokens)}
    rejected = cascade(rules(column, tokens, m), rule_order(docs, text))
    return measured.withColumns({"base_failed": base_failed(m), "kept": ~rejected}).drop(held)


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their own columns."""
    return docs.where(~rejection(F.col(text), rule_order(docs, text)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return judge_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                      "n_repeat_words", "base_failed", "kept")
