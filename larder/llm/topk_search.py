"""Exact nearest-vector search by inner product, pruned dimension block by dimension block.

Vectors are scaled to integers and stored in blocks of vertical layout, one
row of a matrix for each dimension.  Some queries at once add up their products
with a block of candidates a few dimensions at a time.  What the dimensions still
to come can add is bounded by the remaining masses, the lengths of both vectors'
rests; candidates that cannot reach any of these queries' ``k`` best any more are
dropped, and the arrays are compacted to the others.

Every group of query blocks meets every group of candidate blocks once, so the
result is exact.  The groups have a bounded size, and what a task holds does not
grow with the table.

Vectors that are NULL or hold NULL, NaN or an infinite component, and rows
without an id, take no part.  Vectors of different lengths are not compared.
Repeated candidate rows each count; repeated query rows are answered once.
Scores are exact while they stay below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from larder.sources.tables import read_table

SCALE = 256
BLOCK_ROWS = 4096
BLOCK_DIMENSIONS = 16
QUERY_GROUP = 64  # blocks
CANDIDATE_GROUP = 128
QUERIES_AT_ONCE = 128

BLOCK = "block long, dimensions int, kind string, ids binary, components binary"
FOUND = "query long, query_id long, vec_id long, score long"


class Block(NamedTuple):
    """Ids and scaled components, ``components[d, i]`` for dimension ``d`` of vector ``i``."""

    ids: np.ndarray
    components: np.ndarray

    @classmethod
    def read(cls, row: dict) -> Block:
        own = np.frombuffer(row["ids"], np.int64)
        return cls(own, np.frombuffer(row["components"], row["kind"]).reshape(-1, len(own)).astype(np.float64))


def smallest_kind(matrix: np.ndarray) -> str:
    """The smallest type that holds these whole numbers."""
    highest = np.abs(matrix).max(initial=0)
    return "<i2" if highest < 1 << 15 else "<i4" if highest < 1 << 31 else "<f8"


def vector_blocks(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Blocks of the usable rows of ``vectors``, which has an id and an array column."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = 0
        for batch in batches:
            ids, arrays = batch.columns
            lengths = pc.list_value_length(arrays).fill_null(0).to_numpy(zero_copy_only=False)
            for length in np.unique(lengths[lengths > 0]):
                rows = pa.array(np.flatnonzero(lengths == length))
                flat = pc.list_flatten(arrays.take(rows)).to_numpy(zero_copy_only=False).astype(np.float64)
                matrix = flat.reshape(-1, length)
                own = ids.take(rows)
                usable = np.isfinite(matrix).all(axis=1) & own.is_valid().to_numpy(zero_copy_only=False)
                matrix = np.floor(scale * matrix[usable])
                own = own.fill_null(0).to_numpy()[usable]
                for start in range(0, len(own), BLOCK_ROWS):
                    part = slice(start, start + BLOCK_ROWS)
                    number += 1
                    kind = smallest_kind(matrix[part])
                    yield pa.RecordBatch.from_pydict({
                        "block": [(TaskContext.get().partitionId() << 32) + number],
                        "dimensions": pa.array([length], pa.int32()), "kind": [kind],
                        "ids": [own[part].astype(np.int64).tobytes()],
                        "components": [np.ascontiguousarray(matrix[part].T).astype(kind).tobytes()]})

    return vectors.mapInArrow(blocks, BLOCK)


def remaining_masses(components: np.ndarray) -> np.ndarray:
    """Lengths of what is left of each vector from each dimension block on."""
    squares = np.add.reduceat(components ** 2, np.arange(0, len(components), BLOCK_DIMENSIONS), axis=0)
    return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])


def best_of(queries: np.ndarray, masses: np.ndarray, candidates: np.ndarray, candidate_masses: np.ndarray,
            floors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the candidates that may reach the floor of one of the queries, and their scores for each query."""
    alive, scores = np.arange(candidates.shape[1]), np.zeros((queries.shape[1], candidates.shape[1]))
    for number, start in enumerate(range(0, len(queries), BLOCK_DIMENSIONS)):
        dims = slice(start, start + BLOCK_DIMENSIONS)
        scores += queries[dims].T @ candidates[dims]
        if number + 1 < len(masses) and np.isfinite(floors).all():
            margin = np.outer(masses[number + 1], candidate_masses[number + 1, alive]) + 1
            kept = (scores + margin >= floors[:, None]).any(axis=0)
            if 2 * kept.sum() < len(kept):
                alive, scores, candidates = alive[kept], scores[:, kept], candidates[:, kept]
    return alive, scores


def search(candidates: list[Block], queries: Block, k: int) -> list[list[tuple[int, int]]]:
    """Ids and scores of the ``k`` best candidates of each query, best first."""
    best, floors = [[] for _ in queries.ids], np.full(len(queries.ids), -np.inf)
    masses = remaining_masses(queries.components)
    for others in candidates:
        other_masses = remaining_masses(others.components)
        for start in range(0, len(best), QUERIES_AT_ONCE):
            part = slice(start, start + QUERIES_AT_ONCE)
            alive, scores = best_of(queries.components[:, part], masses[:, part], others.components, other_masses, floors[part])
            reached = scores >= floors[part, None]
            for i in np.flatnonzero(reached.any(axis=1)):
                at = np.flatnonzero(reached[i])
                at = at[others.ids[alive[at]] != queries.ids[start + i]]
                own = scores[i, at]
                if len(at) > k:
                    first = np.lexsort((others.ids[alive[at]], -own))[:k]
                    at, own = at[first], own[first]
                new = zip(others.ids[alive[at]].tolist(), own.astype(np.int64).tolist())
                found = sorted([*best[start + i], *new], key=lambda pair: (-pair[1], pair[0]))[:k]
                best[start + i] = found
                if len(found) == k:
                    floors[start + i] = found[-1][1]
    return best


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best rows for each query row.

    ``vectors`` has an id and an array column; a row with the query's own id is
    no candidate, and ties go to the smaller id.
    """
    def found(left: pa.Table, right: pa.Table) -> pa.Table:
        candidates, rows = [Block.read(row) for row in left.to_pylist()], []
        for row in right.to_pylist() if candidates else ():
            queries = Block.read(row)
            for i, own in enumerate(search(candidates, queries, k)):
                rows += [(row["block"] * BLOCK_ROWS + i, queries.ids[i], *pair) for pair in own]
        columns = list(zip(*rows)) or [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query", "query_id", "vec_id", "score"])

    name, components = vectors.columns
    asked = vectors.where(is_query).dropDuplicates([name, components])
    query_blocks = -(-asked.count() // BLOCK_ROWS) or 1
    query_groups = -(-query_blocks // QUERY_GROUP)
    groups = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                 -(-vectors.count() // (BLOCK_ROWS * CANDIDATE_GROUP)))

    def placed(blocks: DataFrame, own: str, number: int, other: str, others: int) -> DataFrame:
        """Each block in a group of its own side, once for each group of the other side."""
        return blocks.withColumn(own, F.pmod(F.xxhash64("block"), F.lit(number))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    cell = ["candidates", "queries", "dimensions"]
    candidates = placed(vector_blocks(vectors), "candidates", groups, "queries", query_groups)
    queries = placed(vector_blocks(asked.repartition(query_blocks)), "queries", query_groups, "candidates", groups)
    best = candidates.groupBy(*cell).cogroup(queries.select(*candidates.columns).groupBy(*cell)).applyInArrow(found, FOUND)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth embedding."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return top_k(vectors, F.col("vec_id") % 50 == 0)
