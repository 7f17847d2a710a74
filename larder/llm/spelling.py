"""Grouping spelling variants: words one insertion, deletion or replacement apart.

Every word is a path in two tries, one read forwards and one backwards.  Nodes
are numbered by hashing their path, letter by letter, so no task has to hold a
trie.  A pair of numbers, the node before a position and the node behind it,
then stands for "this beginning, then that ending":

* words with the same pair around one skipped letter differ by that letter;
* a word with a letter skipped and a word split between two letters, with the
  same pair, differ by that letter being inserted.

Grouping by pairs finds all near words without comparing any others.  A group
holds one word for each letter that may be skipped and one that is split, so
the alphabet bounds its size however common its words are.  A pair has 128 bits:
among 10**12 pairs, the odds that two are confused are below one in 10**14.

A word's *form* is its near word with the most occurrences, if these are enough
times its own, and its *root* is where following forms ends.

NULL and empty texts have no words.  Repeated rows count as often as they occur.
Words may be of any length.  Ties go to the word that comes first by code
points.  An empty table gives an empty one, and other columns are not read.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from larder.llm.jaccard_join import MIX, scramble
from larder.session import run_folder

LETTERS = r"A-Za-zÀ-ÿ"
SKIPPED_AGAIN, SKIPPED, SPLIT = 0, 1, 2
PAIRS = "prefix long, suffix long, kind int, id long, n long"


def letter_runs(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """``doc_id`` and ``word`` for each run of at least ``shortest`` letters, ASCII capitals made small."""
    runs = F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{shortest},}})"), F.lit(1))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase))


def path_numbers(codes: np.ndarray, first: np.ndarray, lengths: np.ndarray, step: int) -> np.ndarray:
    """Numbers of the trie nodes on each word's path, the root first: ``lengths + 1`` for each word, in one array.

    ``first`` is where each word's first letter lies in ``codes``; the next lies ``step`` further.
    """
    places = np.cumsum(lengths + 1) - lengths - 1
    numbers = np.zeros(int((lengths + 1).sum()), np.uint64)
    longest_first = np.argsort(-lengths, kind="stable")
    ends = np.searchsorted(-lengths[longest_first], -np.arange(lengths.max(initial=0)), "left")
    for depth, end in enumerate(ends.tolist()):
        own = longest_first[:end]
        parents = numbers[places[own] + depth]
        numbers[places[own] + depth + 1] = scramble(parents * MIX[0] + codes[first[own] + step * depth] + MIX[1])
    return numbers


def node_pairs(words: list[str]) -> tuple[np.ndarray, ...]:
    """``owner``, ``prefix``, ``suffix`` and ``kind`` of every pair of the words, which are not empty.

    Skipping either of two equal letters in a row gives the same word; only the first counts as ``SKIPPED``.
    """
    lengths = np.array(list(map(len, words)), np.int64)
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
    first = np.cumsum(lengths) - lengths
    prefixes = path_numbers(codes, first, lengths, 1)
    suffixes = path_numbers(codes, first + lengths - 1, lengths, -1)
    nodes = np.cumsum(lengths + 1) - lengths - 1
    owner = np.repeat(np.arange(len(words)), lengths + 1)
    place = np.arange(len(owner)) - nodes[owner]
    behind = nodes[owner] + lengths[owner] - place
    skips = np.flatnonzero(place < lengths[owner])
    repeats = np.r_[False, codes[1:] == codes[:-1]] & (place[skips] > 0)
    return (np.r_[owner, owner[skips]], np.r_[prefixes, prefixes[skips]],
            np.r_[suffixes[behind], suffixes[behind[skips] - 1]],
            np.r_[np.full(len(owner), SPLIT), np.where(repeats, SKIPPED_AGAIN, SKIPPED)])


def pair_dictionary(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``id``, ``word``, ``n``)."""
    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                owner, prefix, suffix, kind = node_pairs(part.column("word").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prefix.view(np.int64)), pa.array(suffix.view(np.int64)), pa.array(kind.astype(np.int32)),
                     part.column("id").take(pa.array(owner)), part.column("n").take(pa.array(owner))],
                    names=["prefix", "suffix", "kind", "id", "n"])

    return words.select("id", "word", "n").mapInArrow(paired, PAIRS)


def near_words(words: DataFrame) -> DataFrame:
    """``id``, the number of near words ``n_near``, and ``best``, the one with most occurrences, for words that have any."""
    def near(one: Column, other: Column) -> Column:
        return (((one["kind"] < SPLIT) & (other["kind"] < SPLIT) & (one["id"] != other["id"]))
                | (one["kind"] + other["kind"] == SPLIT + SKIPPED))

    def seen_from(one: Column) -> Column:
        others = F.filter("members", lambda other: near(one, other))
        best = F.transform(others, lambda other: F.struct(other["less"].alias("less"), other["id"].alias("id")))
        return F.struct(one["id"].alias("id"), F.size(others).alias("near"), F.array_min(best).alias("best"))

    member = F.struct((-F.col("n")).alias("less"), "id", "kind")
    groups = pair_dictionary(words).groupBy("prefix", "suffix").agg(F.collect_list(member).alias("members"))
    seen = groups.where(F.size("members") > 1).select(F.explode(F.transform("members", seen_from)).alias("seen"))
    return seen.where("seen.near > 0").groupBy("seen.id").agg(
        F.sum("seen.near").alias("n_near"), F.min("seen.best").alias("best")).select("id", "n_near", "best")


def follow_forms(forms: DataFrame, steps: int) -> DataFrame:
    """``id`` and ``root`` from ``id`` and ``form``, where chains of forms have at most ``steps`` links."""
    roots = forms.select("id", F.col("form").alias("root"))
    for _ in range(max(0, math.ceil(math.log2(max(1, steps))))):
        onward = roots.select(F.col("id").alias("root"), F.col("root").alias("onward"))
        roots = roots.join(onward, "root", "left").select("id", F.coalesce("onward", "root").alias("root"))
    return roots


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for distinct ``words`` with occurrences ``n``.

    A form has at least ``times`` the occurrences of its word.
    """
    spark = words.sparkSession
    folder = run_folder(spark, "spelling")
    words.select("word", "n").write.parquet(f"{folder}/counted")
    # Numbers that follow the order of the words let ties be settled without their text.
    (spark.read.parquet(f"{folder}/counted").repartitionByRange("word").sortWithinPartitions("word")
     .withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{folder}/words"))
    words = spark.read.parquet(f"{folder}/words")
    most = -F.col("best.less")
    (words.join(near_words(words), "id").select(
        "id", "n_near", F.when(most >= times * F.col("n"), F.col("best.id")).alias("form"))
     .write.parquet(f"{folder}/near"))
    near = spark.read.parquet(f"{folder}/near")
    bounds = words.agg(F.min("n"), F.max("n")).first()
    steps = int(math.log(bounds[1] / bounds[0], times) + 1e-9) if bounds[0] else 0
    roots = follow_forms(near.where("form is not null").select("id", "form"), steps)
    named = lambda name, *columns: words.select(F.col("id").alias(name), F.col("word").alias(f"{name}_word"), *columns)
    return (words.join(near, "id", "left").join(roots, "id", "left")
            .join(named("form", F.col("n").alias("form_n")), "form", "left").join(named("root"), "root", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))


def count_words(runs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """``word`` and its occurrences ``n``, for words of at least ``shortest`` letters with at least ``least``."""
    return (runs.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least))
