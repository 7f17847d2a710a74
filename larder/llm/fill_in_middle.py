"""Rearranging documents so that a model learns to fill in a missing middle.

A document is cut twice into prefix, middle and suffix, and written with a mark
before each part, the middle last.  Marks are ``<P>``, ``<S>`` and ``<M>``;
documents that hold one of them stay plain, so the cuts can always be undone.

Texts are cut as UTF-8 bytes, while callers count characters.  An index of the
exceptions converts between the two: it holds only the characters of more than
one byte, with the bytes that they and those before them take beyond one.
Between exceptions both positions advance alike, so a lookup is one binary
search and one addition, and a text of ASCII needs no index at all.

NULL and empty texts stay plain and empty.  Cuts depend on ``doc_id`` alone, so
repeated rows are cut alike; a NULL id counts as the empty string.  Texts may be
of any length, an empty table gives an empty one, and columns of the input named
like a result column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from larder.llm.encoders import byte_slices
from larder.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
RESULTS = [StructField("n", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()),
           StructField("middle_chars", LongType()), StructField("output", StringType())]


class ExceptionIndex:
    """Converts positions in a UTF-8 text between characters and bytes."""

    def __init__(self, data: np.ndarray):
        starts = np.flatnonzero(data >= 0xC0)
        extra = 1 + (data[starts] >= 0xE0).astype(np.int64) + (data[starts] >= 0xF0)
        self.excess = np.append(0, np.cumsum(extra))
        self.bytes = starts
        self.characters = starts - self.excess[:-1]

    def to_characters(self, position):
        """The number of characters before a byte that begins a character."""
        return position - self.excess[np.searchsorted(self.bytes, position)]

    def to_bytes(self, position):
        """The number of bytes before a character."""
        return position + self.excess[np.searchsorted(self.characters, position)]


def token_starts(data: np.ndarray) -> np.ndarray:
    """Where the tokens of a UTF-8 text begin: runs of ASCII letters, and every other character."""
    letters = ((data | 0x20) - np.uint8(ord("a"))) < 26
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letters[1:] & letters[:-1])
    return np.flatnonzero(begins)


def draws(seed: int, doc_id) -> list[int]:
    """Four numbers below 2**32 that depend on the document's id alone."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[start:start + 4], "big") for start in (0, 4, 8, 12)]


def rearrange(text: bytes, numbers: list[int], percent: int, suffix_first: int) -> tuple:
    """Number of tokens, form, characters of prefix and middle, and the rearranged text."""
    data = np.frombuffer(text, np.uint8)
    starts = token_starts(data)
    n = len(starts)
    if not n or numbers[2] % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    edges = np.append(starts, len(data))[sorted(number % (n + 1) for number in numbers[:2])]
    first, second = edges.tolist()
    prefix_chars, both_chars = ExceptionIndex(data).to_characters(edges).tolist()
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if numbers[3] % 100 < suffix_first:
        form, parts = "spm", (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    else:
        form, parts = "psm", (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    return n, form, prefix_chars, both_chars - prefix_chars, b"".join(parts)


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """``docs`` with its tokens ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` in place of ``text``.

    About ``percent`` of the documents are rearranged, ``suffix_first`` percent
    of them with the suffix before the prefix (``spm``, otherwise ``psm``).
    """
    taken = {"text", *(field.name for field in RESULTS)}
    own = [field for field in docs.schema if field.name.lower() not in taken]
    schema = StructType([*own, *RESULTS])
    id_place = [field.name.lower() for field in own].index("doc_id")

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            for start, stop in byte_slices(batch.columns[-1]):
                part = batch.slice(start, stop - start)
                *kept, texts = part.columns
                rows = [rearrange(text.as_py() or b"", draws(seed, doc_id.as_py()), percent, suffix_first)
                        for doc_id, text in zip(kept[id_place], texts.cast(pa.binary()))]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
                columns[-1] = columns[-1].cast(pa.string())
                yield pa.RecordBatch.from_arrays([*kept, *columns], names=schema.names)

    return docs.select(*[F.col(f"`{field.name}`") for field in own], "text").mapInArrow(rearranged, schema)


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given."""
    marked = "(?s)^<{}>(.*?)<{}>(.*?)<M>(.*)$"
    return (F.when(form == "psm", F.regexp_replace(output, marked.format("P", "S"), "$1$3$2"))
            .when(form == "spm", F.regexp_replace(output, marked.format("S", "P"), "$2$3$1"))
            .otherwise(output))


def document_forms(spark: SparkSession, folder: str) -> DataFrame:
    """The form of every document, with checksums of its rearranged and its restored text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    checksum = lambda text: F.sha2(text.cast("binary"), 256)
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", checksum(F.col("output")).alias("output_sha256"),
        checksum(restore(F.col("output"), F.col("form"))).alias("restored_sha256"))
