"""Token ids in flat binary files that training jobs can map into memory.

Documents are laid out in ascending order of their ids over many files, each
written by one task.  A file pair holds

* ``<name>.ids``: the token ids of its documents, one after the other, as
  little-endian unsigned integers of two bytes, or four for a vocabulary of
  more than 65,536, with an end id after each document;
* ``<name>.docs``: two little-endian signed 64-bit integers for each document,
  its id and the position in the ``.ids`` file where it ends.

A table in the ``manifest`` folder lists the files.  What precedes a file in
the whole corpus is the running total of the files before it, so no task has to
wait for another.  The manifest names the files of successful attempts only;
files that a lost or repeated task left behind are never read.

NULL and empty texts consist of the end id.  NULL document ids come first and
are stored as the smallest 64-bit integer.  Repeated rows are all written.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from larder.llm.encoders import byte_slices, id_encoder, read_model
from larder.session import run_folder
from larder.sources.tables import read_table

NO_ID = -(1 << 63)
MANIFEST = "part int, name string, id_bytes int, documents long, tokens long"
DIGESTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def write_token_files(docs: DataFrame, model: bytes, folder: str, end_id: int = 0) -> DataFrame:
    """Write the texts of ``docs`` (``doc_id``, ``text``) below ``folder``; the manifest."""
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, encoder, documents, tokens = TaskContext.get(), id_encoder(model), 0, 0
        store, root = fs.FileSystem.from_uri(folder)
        name = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}"
        end = np.array(end_id, encoder.dtype).tobytes()
        with store.open_output_stream(f"{root}/{name}.ids") as ids, store.open_output_stream(f"{root}/{name}.docs") as index:
            for batch in batches:
                for start, stop in byte_slices(batch.column("text")):
                    part = batch.slice(start, stop - start)
                    encoded = [own + end for own in encoder.encode(part.column("text").to_pylist())]
                    ends = tokens + np.cumsum([len(own) // encoder.dtype.itemsize for own in encoded])
                    ids.write(b"".join(encoded))
                    doc_ids = part.column("doc_id").fill_null(NO_ID).to_numpy()
                    index.write(np.stack([doc_ids, ends], axis=1).astype("<i8").tobytes())
                    documents, tokens = documents + len(encoded), int(ends[-1])
        if documents:
            yield pa.RecordBatch.from_pylist(
                [{"part": task.partitionId(), "name": name, "id_bytes": encoder.dtype.itemsize,
                  "documents": documents, "tokens": tokens}],
                schema=pa.schema([("part", pa.int32()), ("name", pa.string()), ("id_bytes", pa.int32()),
                                  ("documents", pa.int64()), ("tokens", pa.int64())]))

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    place = [F.asc_nulls_first("doc_id"), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*place).sortWithinPartitions(*place)
    ordered.mapInArrow(written, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def open_file(folder: str, name: str, dtype: str) -> np.ndarray:
    """A flat file as an array: mapped into memory, or read where the store has no local files."""
    store, root = fs.FileSystem.from_uri(folder)
    path = f"{root}/{name}"
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)


def documents_of(folder: str, name: str, id_bytes: int) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Document id, start in the file and token ids of each document of one file pair."""
    ids, start = open_file(folder, f"{name}.ids", f"<u{id_bytes}"), 0
    for doc_id, end in open_file(folder, f"{name}.docs", "<i8").reshape(-1, 2).tolist():
        yield None if doc_id == NO_ID else doc_id, start, ids[start:end]
        start = end


def read_digests(manifest: DataFrame, folder: str) -> DataFrame:
    """Start in the corpus, length and checksum of every document, from the files."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "n_tokens", "ids_crc32"]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)
        for batch in batches:
            for file in batch.to_pylist():
                rows = []
                for doc_id, start, ids in documents_of(folder, file["name"], file["id_bytes"]):
                    rows.append((doc_id, file["base"] + start, len(ids), zlib.crc32(ids.astype("<u4"))))
                    if len(rows) == 10_000:
                        yield pack(rows)
                        rows = []
                if rows:
                    yield pack(rows)

    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    files = manifest.withColumn("base", before).repartition(max(1, manifest.count()))
    return files.mapInArrow(digests, DIGESTS)


def token_file_digests(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents written as token files and read back."""
    target = run_folder(spark, "token-files")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return read_digests(write_token_files(docs, read_model("byte_bpe_50k.json", tokenizer_folder), target), target)
