import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from larder.llm.fill_in_middle import ExceptionIndex, fill_in_middle, restore

SCHEMA = "doc_id long, text string, n string, extra int"
TEXTS = [None, "", "plain words here", "é", "naïve café 漢字 😀 text, twice", "a<P>b", "x <S> y", "<M>", "<" * 5 + "P" + ">" * 3,
         "line\nbreak\r\n\ttab  ", "$1 \\2 costs $3", "😀" * 50, "word " * 2000, "<P", ">S>", "ÀÉÿ" * 7]


def brute_force(doc_id, text):
    """Form, characters and output, by slicing the text as characters."""
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[start:start + 8], 16) for start in range(0, 32, 8))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(tokens), "plain", None, None, text
    low, high = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:low], tokens[low:high], tokens[high:]))
    if h4 % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_forms_equal_slicing_by_characters_and_can_be_undone(spark):
    rows = [(doc_id, text, "kept", 7) for doc_id in [None, 0, 1, 1, 2, 3, -4, 10**15, *range(20, 40)] for text in TEXTS]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("original", F.col("text"))
    found = fill_in_middle(docs).withColumn("restored", restore(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    assert {row["form"] for row in found} == {"plain", "psm", "spm"}
    for row in found:
        assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"], row["output"]) == brute_force(
            row["doc_id"], row["original"])
        assert row["restored"] == (row["original"] or "")
        assert row["extra"] == 7


def test_an_empty_table_gives_an_empty_one(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).collect() == []


def test_positions_convert_both_ways():
    text = "aé漢b😀😀c"
    index = ExceptionIndex(np.frombuffer(text.encode(), np.uint8))
    edges = [len(text[:position].encode()) for position in range(len(text) + 1)]
    assert index.to_bytes(np.arange(len(text) + 1)).tolist() == edges
    assert index.to_characters(np.array(edges)).tolist() == list(range(len(text) + 1))
