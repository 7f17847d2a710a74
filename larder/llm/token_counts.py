"""Counting tokens without keeping them.

Texts reach Python in Arrow batches, which are cut into slices of about equal
bytes; the tokenizer sees each slice's new words in one batch, and only
numbers return.  Long texts are split where no token can span the cut.

NULL and empty texts have no bytes and no tokens.  Repeated rows are counted
alike, and columns of the input named like a result column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from larder.llm.encoders import byte_slices, length_encoder, read_model
from larder.sources.tables import read_table

COUNTS = ("n_bytes", "n_tokens")


def count_tokens(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """``docs`` without the text, with ``n_bytes`` (UTF-8) and ``n_tokens`` by a sentence-piece model."""
    own = [f for f in docs.schema if f.name != text and f.name.lower() not in COUNTS]
    schema = StructType([*own, *(StructField(name, LongType()) for name in COUNTS)])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = length_encoder(model)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for start, stop in byte_slices(texts):
                part = texts.slice(start, stop - start)
                columns = [c.slice(start, stop - start) for c in batch.columns[:-1]]
                columns += [pc.binary_length(part).fill_null(0).cast(pa.int64()),
                            pa.array(encoder.encode(part.to_pylist()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(*[f.name for f in own], F.col(text)).mapInArrow(counted, schema)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_folder: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has over ``limit`` tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counts = count_tokens(docs, read_model("piece_bpe_32k.model", tokenizer_folder))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
