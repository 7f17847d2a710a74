"""Linking documents whose sets of word n-grams overlap, by vertical partitioning.

N-grams are compared as 64-bit hashes.

*Candidates.*  Two sets that must have nearly all in common differ in few
n-grams.  If the n-grams are cut into more fragments than that, some fragment is
the same in both, and chance hardly ever makes a whole fragment equal.  Sets that
need less in common have too many fragments for that, with too little in each.
They share one of the rarest n-grams of both, if as many are taken as a linked set
may lack, and one more.  To count them, the n-grams of the whole corpus are dealt
by ranges of their hashes, a few bytes each; two that agree in those bytes cost
time, never a link.  An n-gram that no other text has links none, so most texts
without a near copy drop out here.  Either way documents that share nothing need
no comparison, and those that do form families.

*Overlaps.*  Within a family, documents that share none of their rarest n-grams
are set aside.  The n-grams that at least two of the others have are cut into
fragments of bounded width.  Each fragment gives partial overlaps of all pairs
at once, which are summed per pair.  Large families are split into blocks, and
every two blocks meet in a task of their own.  Only enough links to connect the
documents leave it, so a group of copies never turns into all its pairs, and no
link between different components is lost.

A text with fewer words than an n-gram counts as one n-gram.  NULL texts and
those without words are empty and linked with nothing.  Equal texts are compared
once.  Rows with a NULL id are linked as others, but cannot name a component.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from larder.llm.components import linked_components
from larder.operators.joins import lookup_join
from larder.session import run_folder
from larder.sources.tables import read_table

RARE_RANGE = 1.5
FRAGMENT_RANGE = 1.1
SPARE = 3
WHOLE_FRAGMENTS_FROM = 85
BLOCK_DOCUMENTS = 2000
BLOCK_CHARACTERS = 8_000_000
FRAGMENT_WIDTH = 4096
COUNTER_BITS = 22
COUNTERS_A_ROW = 4096
RANGE_BITS = 10
BATCH_TEXTS = 1 << 16

DEALT = "batch long, range long, owners binary, grams binary, counts binary, keys binary, sizes binary"

MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; one to one."""
    values = (values ^ (values >> np.uint64(30))) * MIX[1]
    values = (values ^ (values >> np.uint64(27))) * MIX[2]
    return values ^ (values >> np.uint64(31))


def ngrams(text: str | None, width: int) -> np.ndarray:
    """The distinct word n-grams of a text as sorted hashes; ASCII capitals count as small letters."""
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not len(hashes):
        return hashes
    size = max(1, len(hashes) - width + 1)
    grams = np.zeros(size, np.uint64)
    for place in range(min(width, len(hashes))):
        grams = scramble(grams * MIX[0] + hashes[place:place + size])
    return np.unique(grams)


def rare_size(sizes, percent: int):
    """How many n-grams a linked set of each size may lack, and one more."""
    return sizes + 1 + -percent * sizes // 100


def counter_of(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def counter_rows(counters: np.ndarray) -> tuple[list[int], list[bytes]]:
    """The used parts of a table of counters, by number."""
    parts = np.minimum(counters, 0xFFFF).astype("<u2").reshape(-1, COUNTERS_A_ROW)
    used = np.flatnonzero(parts.any(axis=1)).tolist()
    return used, [zlib.compress(parts[part].tobytes(), 1) for part in used]


def frequency_classes(rows: DataFrame) -> np.ndarray:
    """For each counter, eight times the binary logarithm of its sum over ``rows`` of ``part`` and ``counters``."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed in zip(batch.column("part").to_pylist(), batch.column("counters").to_pylist()):
                own = np.frombuffer(zlib.decompress(packed), "<u2")
                totals[part] = totals.get(part, 0) + own.astype(np.int64)
        classes = [np.minimum(8 * np.log2(1 + total), 255).astype(np.uint8).tobytes() for total in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array(classes, pa.binary())],
                                         names=["part", "classes"])

    classes = np.zeros(((1 << COUNTER_BITS) // COUNTERS_A_ROW, COUNTERS_A_ROW), np.uint8)
    for row in rows.repartition("part").mapInArrow(summed, "part int, classes binary").collect():
        classes[row["part"]] = np.frombuffer(row["classes"], np.uint8)
    return classes.ravel()


def packed_row(batch: int, number: int, **arrays: np.ndarray) -> dict:
    return {"batch": batch, "range": number, **{name: values.tobytes() for name, values in arrays.items()}}


def packed_batch(rows: list[dict]) -> pa.RecordBatch:
    types = [pa.int64()] * 2 + [pa.binary()] * 5
    names = ["batch", "range", "owners", "grams", "counts", "keys", "sizes"]
    return pa.RecordBatch.from_arrays([pa.array([row.get(name) for row in rows], kind) for name, kind in zip(names, types)],
                                      names=names)


def unpacked(column: pa.ChunkedArray, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(value, kind) for value in column.to_pylist()]


def deal_ngrams(texts: DataFrame, width: int) -> DataFrame:
    """The n-grams of each batch of texts, one row for each range of hashes, and a row with the texts' keys and set sizes."""
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in (batch.slice(start, BATCH_TEXTS) for batch in batches for start in range(0, batch.num_rows, BATCH_TEXTS)):
            number += 1
            keys, places = np.unique(batch.column("key").to_numpy(), return_index=True)
            column = batch.column("text")
            sets = [ngrams(column[int(i)].as_py(), width) for i in places]
            sizes = np.array(list(map(len, sets)), np.int64)
            grams = np.concatenate([*sets, np.array([], np.uint64)])
            order = np.argsort(grams)
            owners, grams = np.repeat(np.arange(len(keys), dtype=np.uint16), sizes)[order], grams[order]
            ranges = (grams >> np.uint64(64 - RANGE_BITS)).astype(np.int64)
            rest = (grams >> np.uint64(32 - RANGE_BITS)).astype(np.uint32)
            starts = np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1]]) if len(ranges) else np.array([], np.int64)
            rows = [packed_row(number, int(ranges[start]), owners=owners[start:end], grams=rest[start:end])
                    for start, end in zip(starts, np.append(starts[1:], len(ranges)))]
            yield packed_batch([*rows, packed_row(number, -number, keys=keys, sizes=sizes)])

    return texts.mapInArrow(dealt, DEALT)


def shared_ngrams(table: pa.Table) -> pa.Table:
    """Of the n-grams in a range, those that several texts have, with their number; other rows as they are."""
    if table["range"][0].as_py() < 0:
        return table
    number, grams = table["range"][0].as_py(), unpacked(table["grams"], np.uint32)
    _, inverse, counts = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    counts = np.split(counts[inverse].astype(np.uint32), np.cumsum(list(map(len, grams)))[:-1])
    rows = [packed_row(batch, number, owners=own[count > 1], grams=gram[count > 1], counts=count[count > 1])
            for batch, own, gram, count in zip(table["batch"].to_pylist(), unpacked(table["owners"], np.uint16), grams, counts)
            if (count > 1).any()]
    return pa.Table.from_batches([packed_batch(rows)])


def rare_marks(owners: np.ndarray, grams: np.ndarray, counts: np.ndarray, sizes: np.ndarray,
               percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each set's rarest n-grams and the sets they belong to, such that linked sets have one in common.

    Given are the n-grams that sets have in common with others, and the sizes of
    the whole sets.  The marks differ between ranges of sizes; a set near a
    range's upper end takes part in the next one too.
    """
    order = np.lexsort((grams, counts, owners))
    owners, grams = owners[order], grams[order]
    shared = np.bincount(owners, minlength=len(sizes))
    # The n-grams that no other set has are the rarest of all.
    wanted = rare_size(sizes, percent) - (sizes - shared)
    rarest = np.arange(len(owners)) - (np.cumsum(shared) - shared)[owners] < wanted[owners]
    owners, grams = owners[rarest], grams[rarest]
    marks, of, upper = [np.array([], np.uint64)], [np.array([], np.int64)], 1
    while len(owners) and upper <= sizes.max() * 100 // percent:
        lower, upper = upper, max(upper + 1, int(upper * RARE_RANGE))
        own = (lower <= sizes[owners] * 100 // percent) & (sizes[owners] < upper)
        marks.append(scramble(grams[own] + scramble(np.array([upper], np.uint64))))
        of.append(owners[own])
    return np.concatenate(marks), np.concatenate(of)


def rarest_in_common(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``mark`` and ``key`` of the texts that may have a linked one, by their rarest n-grams."""
    def marked(table: pa.Table) -> pa.Table:
        own = table["range"].to_numpy() < 0
        keys, sizes = (unpacked(table[name].filter(pa.array(own)), np.int64)[0] for name in ("keys", "sizes"))
        table = table.filter(pa.array(~own))
        owners, rest, counts = (np.concatenate([*unpacked(table[name], kind), np.array([], kind)])
                                for name, kind in (("owners", np.uint16), ("grams", np.uint32), ("counts", np.uint32)))
        held = np.array([len(value) // 4 for value in table["grams"].to_pylist()], np.int64)
        grams = (np.repeat(table["range"].to_numpy().astype(np.uint64), held) << np.uint64(32)) | rest.astype(np.uint64)
        marks, of = rare_marks(owners.astype(np.int64), grams, counts, sizes, percent)
        marks, of = once_a_batch(marks, keys[of])
        return pa.table({"mark": pa.array(marks.astype(np.int64)), "key": pa.array(of, pa.int64())})

    shared = deal_ngrams(texts, width).groupBy("range").applyInArrow(shared_ngrams, DEALT)
    return shared.groupBy("batch").applyInArrow(marked, "mark long, key long")


def fragment_marks(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the fragments of a set, such that linked sets have one in common.

    Linked sets below a size differ in a bounded number of n-grams, so of enough
    fragments several are the same in both.  Fragments with fewer than two
    n-grams say little.  They are used only by sets that have so many of them
    that all the fragments shared with a linked set might be such.

    The fragments differ between ranges of sizes; a set near a range's upper end
    takes part in the next one too.
    """
    size, found, upper = len(grams), [], 1
    while size and upper <= size * 100 // percent:
        upper = max(upper + 1, int(upper * FRAGMENT_RANGE))
        if size < upper:
            differing = 2 * (upper - 1) * (100 - percent) // (100 + percent)
            same = 1 + differing // SPARE
            salt = scramble(np.array([upper], np.uint64))
            place = ((scramble(grams ^ salt) >> np.uint64(32)) % np.uint64(differing + same)).astype(np.int64)
            sizes = np.bincount(place, minlength=differing + same)
            content = np.zeros(len(sizes), np.uint64)
            np.add.at(content, place, scramble(grams))
            least = next(least for least in (2, 1, 0) if (sizes < least).sum() < same)
            used = np.flatnonzero(sizes >= least)
            found.append(scramble(content[used] + scramble(salt + used.astype(np.uint64))))
    return np.concatenate([np.array([], np.uint64), *found])


def once_a_batch(marks: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The marks and keys of a batch, each mark once, joining the same keys.

    Keys that share a mark with another one are joined to the first by a mark of
    their own.  So a mark that very many texts have meets few of them in one task.
    """
    order = np.argsort(marks, kind="stable")
    marks, keys = marks[order], keys[order]
    starts = np.flatnonzero(np.r_[True, marks[1:] != marks[:-1]]) if len(marks) else np.array([], np.int64)
    hubs = np.repeat(keys[starts], np.diff(np.append(starts, len(keys))))
    first, other = np.unique(np.stack([hubs, keys])[:, hubs != keys], axis=1)
    own = scramble(scramble(first.astype(np.uint64)) ^ other.astype(np.uint64))
    return np.concatenate([marks[starts], own, own]), np.concatenate([keys[starts], first, other])


def shared_marks(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``key``, ``hub`` that join all ``key`` values whose texts have a mark in common."""
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places = np.unique(batch.column("key").to_numpy(), return_index=True)
            column = batch.column("text")
            marks = [fragment_marks(ngrams(column[int(i)].as_py(), width), percent) for i in places]
            marks, owners = once_a_batch(np.concatenate([*marks, np.array([], np.uint64)]),
                                         np.repeat(keys, list(map(len, marks))))
            yield pa.RecordBatch.from_arrays([pa.array(marks.astype(np.int64)), pa.array(owners)], names=["mark", "key"])

    if percent >= WHOLE_FRAGMENTS_FROM:
        marks = texts.mapInArrow(marked, "mark long, key long")
    else:
        marks = rarest_in_common(texts, width, percent)
    return marks.select("key", F.min("key").over(Window.partitionBy("mark")).alias("hub")).where("key <> hub")


def only_members(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose ``key`` may be among those of ``members``, equal texts once a task.

    Keys are looked up in a table of fixed size, so a few others pass, but no
    text has to move to find that it has no partner.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            counters[counter_of(scramble(batch.column(0).to_numpy().astype(np.uint64)))] = 1
        parts, packed = counter_rows(counters)
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(packed, pa.binary())], names=["part", "counters"])

    classes = frequency_classes(members.select("key").mapInArrow(counted, "part int, counters binary"))
    sent = texts.sparkSession.sparkContext.broadcast(np.packbits(classes > 0))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, seen = np.unpackbits(sent.value).astype(bool), set()
        for batch in batches:
            may = used[counter_of(scramble(batch.column("key").to_numpy().astype(np.uint64)))]
            pairs = zip(batch.column("key").to_pylist(), batch.column("check").to_pylist())
            kept = []
            for place, pair in enumerate(pairs):
                if may[place] and pair not in seen:
                    seen.add(pair)
                    kept.append(place)
            yield batch.take(pa.array(kept, pa.int64()))

    return texts.mapInArrow(chosen, texts.schema)


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each left and right set share: the sum over fragments of the n-gram order."""
    documents = np.repeat(np.arange(len(left) + len(right)), list(map(len, left + right)))
    total = np.zeros((len(left), len(right)), np.float32)
    if not total.size:
        return total.astype(np.int64)
    _, column, counts = np.unique(np.concatenate(left + right), return_inverse=True, return_counts=True)
    shared = counts > 1
    column = np.where(shared, np.cumsum(shared) - 1, -1)[column]
    order = np.argsort(column, kind="stable")
    column, documents = column[order], documents[order]
    for start in range(0, int(shared.sum()), FRAGMENT_WIDTH):
        own = slice(*np.searchsorted(column, (start, start + FRAGMENT_WIDTH)))
        fragment = np.zeros((len(left) + len(right), FRAGMENT_WIDTH), np.float32)
        fragment[documents[own], column[own] - start] = 1
        total += fragment[:len(left)] @ fragment[len(left):].T
    return total.astype(np.int64)


def may_link(grams: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets share one of their rarest n-grams, as counted among these sets, with another."""
    sizes = np.array(list(map(len, grams)))
    owner = np.repeat(np.arange(len(grams)), sizes)
    _, column, counts = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    order = np.lexsort((column, counts[column], owner))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rarest = order[place < rare_size(sizes, percent)[owner]]
    shared = np.bincount(column[rarest], minlength=len(counts)) > 1
    return np.bincount(owner[rarest], shared[column[rarest]], minlength=len(grams)) > 0


def connecting_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links ``(first, other)`` that connect what the symmetric matrix ``linked`` connects."""
    waiting, links = np.ones(len(linked), bool), []
    for first in range(len(linked)):
        if not waiting[first]:
            continue
        waiting[first], reached = False, [first]
        while reached:
            new = np.flatnonzero(linked[reached].any(axis=0) & waiting)
            waiting[new] = False
            links += [(first, int(other)) for other in new]
            reached = new.tolist()
    return links


def family_links(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between members of a family, from their texts."""
    def compared(table: pa.Table) -> pa.Table:
        nodes, blocks = table["node"].to_numpy(), table["block"].to_numpy()
        grams = [ngrams(text.as_py(), width) for text in table["text"]]
        sizes = np.array(list(map(len, grams)))
        alive = may_link(grams, percent)
        sides = [np.flatnonzero(alive & (blocks == block)) for block in np.unique(blocks)]
        left, right = sides[0], sides[-1]
        common = overlaps([grams[i] for i in left], [grams[i] for i in right])
        union = sizes[left][:, None] + sizes[right] - common
        linked = np.zeros((len(nodes), len(nodes)), bool)
        linked[np.ix_(left, right)] = 100 * common >= percent * union
        links = connecting_links(linked | linked.T)
        return pa.table({"a": pa.array([int(nodes[i]) for i, _ in links], pa.int64()),
                         "b": pa.array([int(nodes[j]) for _, j in links], pa.int64())})

    families = members.groupBy("family").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_DOCUMENTS, F.sum(F.length("text")) / BLOCK_CHARACTERS)).alias("blocks"))
    placed = members.join(families, "family").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    met = placed.select("family", "block", "node", "text", other)
    return (met.groupBy("family", F.least("block", "other"), F.greatest("block", "other"))
            .applyInArrow(compared, "a long, b long"))


def same_text(text: Column) -> dict[str, Column]:
    """Columns that tell texts apart."""
    return {"key": F.xxhash64(text), "check": F.crc32(text.cast("binary"))}


def link_documents(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``key`` and ``check`` of the text for each row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``.  Documents are linked when the
    overlap of their sets is at least ``percent`` of the union.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "jaccard-join")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(ngrams(text.as_py(), width)) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sizes, pa.int64())],
                                             names=["doc_id", "key", "check", "n_shingles"])

    keyed = docs.select("doc_id", "text").withColumns(same_text(F.col("text")))
    kind = dict(docs.dtypes)["doc_id"]
    keyed.select("doc_id", "key", "check", "text").mapInArrow(
        measured, f"doc_id {kind}, key long, check long, n_shingles long").write.parquet(f"{folder}/measured")
    sizes = spark.read.parquet(f"{folder}/measured")

    families = linked_components(shared_marks(keyed.select("key", "text"), width, percent))
    members = only_members(keyed.select("key", "check", "text"), families.select(F.col("node").alias("key"))).join(
        families.select(F.col("node").alias("key"), F.col("component").alias("family")), "key")
    members.dropDuplicates(["key", "check"]).withColumn("node", F.monotonically_increasing_id()).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    components = linked_components(family_links(members, width, percent))
    texts = sizes.where("n_shingles > 0").groupBy("key", "check").agg(F.min("doc_id").alias("smallest"))
    grouped = members.select("key", "check", "node").join(components, "node").join(texts, ["key", "check"])
    named = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = grouped.select("key", "check", "component").join(named, "component").drop("component")
    named = texts.join(named, ["key", "check"], "left").select(
        "key", "check", F.coalesce("component_id", "smallest").alias("component_id"))
    return sizes.join(named, ["key", "check"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "key", "check")


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each component: one with its smallest ``doc_id``, or with none if all are NULL.

    Rows without words are kept as they are.  Rows are told apart by a number,
    which is stored with them, for it may differ when ``docs`` is computed again.
    Unless there are very many copies, their numbers go to the texts, not the texts to them.
    """
    folder, row = run_folder(docs.sparkSession, "near-copies"), "_row"
    while row in map(str.lower, docs.columns):
        row += "_"
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = docs.sparkSession.read.parquet(f"{folder}/rows")
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.col(row).alias("row"))
    linked = link_documents(rows.select(place.alias("doc_id"), "text"), width, percent)
    linked.where("n_shingles > 0 and doc_id <> component_id").select(F.col("doc_id.row").alias(row)).write.parquet(f"{folder}/copies")
    copies = docs.sparkSession.read.parquet(f"{folder}/copies")
    return lookup_join(rows, copies, row, "left_anti").select(*docs.columns)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word n-grams."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return link_documents(docs, width=3, percent=90).drop("key", "check")
