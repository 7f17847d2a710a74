"""Packing documents into as few training sequences as possible.

A document's token ids and an end id form one piece, or several where they
exceed the sequence length.  Which pieces share a sequence depends on lengths
alone, so the packing is planned on the histogram of lengths, whose size does
not grow with the corpus.

The plan is a configuration linear program: a configuration is a set of lengths
that fit one sequence, and as few configurations as possible have to cover the
histogram.  Where lengths are many, nearly all sequences can be filled exactly.
Multiplicative weights price the lengths, the dearer the more of their pieces are
still open, and dynamic programming over the capacity finds exact fillings, each
used a whole number of times; longest first packs what is left.

Where that takes over a thousandth more sequences than the tokens would fill, the
program is solved in fractions: each pass adds the configuration most valuable at
the current prices, full or not, and a length gets cheaper as it is covered.  The
configurations used most are rounded to whole numbers, the program is solved again
for what they leave, and the plan with fewer sequences is taken.

Pieces then look up their places: the n-th piece of a length goes where the
plan has its n-th slot.  NULL and empty texts are one end id.  Repeated rows are
all packed.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from larder.llm.encoders import byte_slices, id_encoder, read_model
from larder.session import run_folder
from larder.sources.tables import read_table

CAPACITY = 2048
ROUNDS = 60
PASSES = 600
SOLUTIONS = 20
PRICE_STEP = 0.1
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"


def best_fillings(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each capacity, the highest total value of lengths that fit and the length added last (0: none)."""
    best, last = np.zeros(len(values)), np.zeros(len(values), np.int64)
    for capacity in range(1, len(values)):
        totals = best[capacity - 1::-1] + values[1:capacity + 1]
        at = int(totals.argmax())
        if totals[at] > best[capacity - 1]:
            best[capacity], last[capacity] = totals[at], at + 1
        else:
            best[capacity] = best[capacity - 1]
    return best, last


def filling(last: np.ndarray, capacity: int) -> Counter:
    """The lengths of the best filling of ``capacity``."""
    lengths: Counter = Counter()
    while capacity > 0:
        if last[capacity]:
            lengths[int(last[capacity])] += 1
            capacity -= int(last[capacity])
        else:
            capacity -= 1
    return lengths


def fractional_cover(left: np.ndarray, capacity: int) -> list[tuple[float, dict[int, int]]]:
    """Configurations that together cover ``left``, and how often to use each, in fractions, the most used first."""
    lengths = np.flatnonzero(left)
    need, covered, used = left[lengths].astype(float), np.zeros(len(lengths)), Counter()
    late = np.zeros(len(lengths))
    for number in range(PASSES):
        ratio = covered / need
        prices = np.exp(PRICE_STEP * (ratio.min() - ratio)) / need
        best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
        for length, price in zip(lengths.tolist(), prices.tolist()):
            for _ in range(min(capacity // length, int(left[length]))):
                totals = best[:-length] + price
                better = totals > best[length:]
                if not better.any():
                    break
                best[length:][better], last[length:][better] = totals[better], length
        chosen = filling(last, capacity)
        held = np.array([min(chosen[length], left[length]) for length in lengths.tolist()], float)
        step = (need[held > 0] / held[held > 0]).min()
        covered += step * held
        # The first passes start from prices that say little.
        if 2 * number >= PASSES or len(lengths) > PASSES // 4:
            late += step * held
            used[tuple((int(length), int(count)) for length, count in zip(lengths, held) if count)] += step
    scale = max((late / need).min(), 1e-9)
    return [(times / scale, dict(own)) for own, times in used.most_common()]


def rounded_cover(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """A plan from fractional solutions, each rounded where it is surest."""
    left, plan = np.zeros(capacity + 1, np.int64), []
    left[list(histogram)] = list(histogram.values())
    for _ in range(SOLUTIONS):
        if not left.any():
            break
        cover = fractional_cover(left, capacity)
        for wanted, lengths in cover:
            if 2 * wanted < cover[0][0]:
                break
            times = min(max(1, int(wanted)), *(int(left[length]) // count for length, count in lengths.items()))
            if times:
                plan.append((times, lengths))
                for length, count in lengths.items():
                    left[length] -= times * count
    return plan + longest_first(left, capacity)


def longest_first(left: np.ndarray, capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Sequences filled with the longest piece that fits, until none is left."""
    left, plan = left.copy(), []
    while left.any():
        lengths, room, available = Counter(), capacity, left.copy()
        while room and available[:room + 1].any():
            longest = int(np.flatnonzero(available[:room + 1])[-1])
            lengths[longest] += 1
            available[longest] -= 1
            room -= longest
        times = min(int(left[length]) // count for length, count in lengths.items())
        plan.append((times, dict(lengths)))
        for length, count in lengths.items():
            left[length] -= times * count
    return plan


def plan_packing(histogram: dict[int, int], capacity: int = CAPACITY, rounds: int = ROUNDS) -> list[tuple[int, dict[int, int]]]:
    """How often to use which configuration; together they hold each length as often as ``histogram`` has it."""
    total, left = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        total[length] = left[length] = count
    plan: list[tuple[int, dict[int, int]]] = []

    def use(lengths: Counter, most: int) -> None:
        times = min(most, *(int(left[length]) // count for length, count in lengths.items()))
        if times:
            plan.append((times, dict(lengths)))
            for length, count in lengths.items():
                left[length] -= times * count

    sizes = np.arange(capacity + 1) / capacity
    for number in range(rounds):
        if not left.any():
            break
        still_open = np.divide(left, total, out=np.zeros(capacity + 1), where=total > 0)
        prices = np.where(left > 0, sizes ** 1.02 * np.exp(0.05 * still_open / max(still_open.max(), 1e-9)), -1.0)
        _, last = best_fillings(prices)
        share = 1 / (1 + (rounds - number) // 12)
        for length in np.flatnonzero(left)[::-1].tolist():
            lengths = filling(last, capacity - length)
            lengths[length] += 1
            if sum(size * count for size, count in lengths.items()) == capacity:
                use(lengths, math.ceil(left[length] * share))
    plan += longest_first(left, capacity)
    sequences = lambda own: sum(times for times, _ in own)
    fewest = -(-sum(length * count for length, count in histogram.items()) // capacity)
    if sequences(plan) > fewest + fewest // 1000:
        plan = min(plan, rounded_cover(histogram, capacity), key=sequences)
    return plan


def slots(plan: list[tuple[int, dict[int, int]]]) -> dict[int, np.ndarray]:
    """For each length, its slots' runs: first slot, first sequence, slots in each sequence, first offset."""
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    used: Counter = Counter()
    sequence = 0
    for times, lengths in plan:
        offset = 0
        for length, count in sorted(lengths.items(), reverse=True):
            runs.setdefault(length, []).append((used[length], sequence, count, offset))
            used[length] += times * count
            offset += length * count
        sequence += times
    return {length: np.array(own, np.int64) for length, own in runs.items()}


def cut_pieces(docs: DataFrame, model: bytes, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """The pieces of ``docs`` (``doc_id``, ``text``), numbered within each length and task."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, encoder, seen = TaskContext.get().partitionId(), id_encoder(model), Counter()
        for batch in batches:
            for start, stop in byte_slices(batch.column("text")):
                own = batch.slice(start, stop - start)
                rows = []
                for doc_id, encoded in zip(own.column("doc_id").to_pylist(), encoder.encode(own.column("text").to_pylist())):
                    ids = np.append(np.frombuffer(encoded, encoder.dtype), end_id).astype("<u4")
                    for number, at in enumerate(range(0, len(ids), capacity)):
                        piece = ids[at:at + capacity]
                        rows.append((doc_id, number, at, len(piece), zlib.crc32(piece), part, seen[len(piece)]))
                        seen[len(piece)] += 1
                names = [field.split()[0] for field in PIECE.split(", ")]
                types = [pa.int32() if field.endswith("int") else pa.int64() for field in PIECE.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECE)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; they must be stored, as their numbers are read twice."""
    counts = pieces.groupBy("part", "length").count()
    histogram = {row["length"]: row["count"] for row in counts.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    runs = slots(plan_packing(histogram, capacity))
    sent = pieces.sparkSession.sparkContext.broadcast(runs)

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, slot: pd.Series) -> pd.DataFrame:
        found = np.zeros((len(length), 2), np.int64)
        for size, at in length.groupby(length).indices.items():
            own, wanted = sent.value[size], slot.to_numpy()[at]
            first, sequence, count, offset = own[np.searchsorted(own[:, 0], wanted, "right") - 1].T
            found[at, 0] = sequence + (wanted - first) // count
            found[at, 1] = offset + (wanted - first) % count * size
        return pd.DataFrame(found, columns=["sequence_id", "offset"])

    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    bases = counts.select("part", "length", before.alias("before"))
    own = [c for c in pieces.columns if c not in ("part", "place")]
    return (pieces.join(bases, ["part", "length"])
            .select(*own, placed("length", F.col("before") + F.col("place")).alias("placed")).select(*own, "placed.*"))


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """The pieces of ``docs`` with their sequences, by way of a table in the shared folder."""
    spark = docs.sparkSession
    stored = run_folder(spark, "packing") + "/pieces"
    cut_pieces(docs, read_model("word_bpe_49k.json", tokenizer_folder)).write.parquet(stored)
    return pack(spark.read.parquet(stored))


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most ``CAPACITY`` tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_folder)
