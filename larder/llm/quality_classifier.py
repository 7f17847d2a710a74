"""Scoring text quality by the labels of similar documents.

A text is described by its counts of hashed three-byte sequences and by how
much it repeats itself.  A singular value decomposition of the labelled
documents' descriptions gives a latent space of few dimensions.  Every document
is compared with every labelled one there, by exact cosines computed in blocks,
and its nearest neighbours vote with their similarity.

The model is fitted on at most ``LABELLED`` labelled documents, half of each
label where there are enough; this bounds what is broadcast.  Labels serve only
as the votes.  Every text is scored whole.  NULL and empty texts resemble
nothing and get the share of good labels, as does every text where no labels
exist.  Repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.sources.tables import read_table

LABELLED = 4000
NEIGHBOURS = 15
HASHED, REPETITION = 2048, 3
LATENT = 64
BLOCK_ROWS = 256
FOLDS = 5


class Model(NamedTuple):
    """``axes`` of the latent space, the labelled documents' unit ``vectors`` in it, and their ``labels``."""

    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    share: float


def describe(text: str | None) -> np.ndarray:
    """A unit vector of hashed sequence counts, followed by three measures of repetition."""
    data = (text or "").encode("utf-8", "replace")
    described = np.zeros(HASHED + REPETITION, np.float32)
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    if len(codes) < 3:
        return described
    grams = ((codes[:-2] * 65536 + codes[1:-1] * 256 + codes[2:]) * np.uint32(2654435761)) >> np.uint32(21)
    described[:HASHED] = np.sqrt(np.bincount(grams, minlength=HASHED))
    words, lines = data.split(), data.split(b"\n")
    beside = sum(map(bytes.__eq__, words, words[1:]))
    described[HASHED:] = np.sqrt((len(data) * beside / max(1, len(words)), len(data) * (1 - len(set(lines)) / len(lines)),
                                  len(data) * max(0.0, 0.5 - len(set(words)) / max(1, len(words)))))
    return described / np.linalg.norm(described)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def latent_axes(described: np.ndarray, wanted: int = LATENT) -> np.ndarray:
    """The leading right singular vectors, by subspace iteration from a fixed start."""
    start = np.random.default_rng(0).standard_normal((described.shape[1], min(wanted + 16, *described.shape)))
    basis = np.linalg.qr(start.astype(np.float32))[0]
    for _ in range(6):
        basis = np.linalg.qr(described.T @ (described @ basis))[0]
    _, _, turned = np.linalg.svd(described @ basis, full_matrices=False)
    return (basis @ turned.T)[:, :wanted]


def fit(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> Model | None:
    """A model from ``labels`` (``doc_id``, ``label`` 0 or 1) and the texts of ``docs`` (``doc_id``, ``text``)."""
    known = labels.where("doc_id is not null and label in (0, 1)").distinct()
    half = [known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2) for label in (0, 1)]
    chosen = half[0].unionByName(half[1])

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [describe(text.as_py()).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())],
                                             names=["label", "described"])

    texts = docs.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id", "label"])
    rows = texts.select("text", F.col("label").cast("int")).mapInArrow(described, "label int, described binary").toArrow()
    if not rows.num_rows:
        return None
    matrix = np.frombuffer(b"".join(rows["described"].to_pylist()), np.float32).reshape(rows.num_rows, -1)
    axes = latent_axes(matrix)
    share = known.agg(F.avg("label")).first()[0]
    return Model(axes, unit(matrix @ axes), rows["label"].to_numpy().astype(np.float32), float(share))


def vote(model: Model, texts: list[str | None], neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Scores between 0 and 1, the similarity-weighted mean label of the nearest labelled documents."""
    cosines = unit(np.stack([describe(t) for t in texts]) @ model.axes) @ model.vectors.T
    nearest = np.argpartition(cosines, -min(neighbours, cosines.shape[1]), axis=1)[:, -neighbours:]
    weights = np.maximum(np.take_along_axis(cosines, nearest, 1), 0).astype(np.float64) ** 4
    total = weights.sum(axis=1)
    voted = (weights * model.labels[nearest]).sum(axis=1) / np.where(total > 0, total, 1)
    return np.clip(np.where(total > 0, voted, model.share), 0, 1)


def score_quality(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``, which has ``doc_id`` and ``text``."""
    if model is None:
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    sent = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*sent.value)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                scores = vote(own, part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")


def document_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality scores of all documents; one fold of the labels is held out for judging them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(docs, fit(docs, labels))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
