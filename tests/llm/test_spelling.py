import random
import re
from collections import Counter

import pytest

from larder.llm.spelling import count_words, letter_runs, spelling_variants

COLUMNS = ("word", "form", "root", "n", "n_near", "form_n")


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) < len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and (len(a) == len(b) and a[same + 1:] == b[same + 1:] or len(a) == len(b) + 1 and a[same + 1:] == b[same:])


def brute_force(counts, times=10):
    forms, found = {}, {}
    for word, n in counts.items():
        others = [other for other in counts if near(word, other)]
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= times * n else None
        found[word] = len(others)
    rows = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, forms[word], root, n, found[word], counts.get(forms[word])))
    return sorted(rows)


def variants(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    return sorted(tuple(row[c] for c in COLUMNS) for row in spelling_variants(words).collect())


@pytest.mark.parametrize("letters, count", [("ab", 150), ("abcé", 500)])
def test_variants_equal_comparing_all_words(spark, letters, count):
    draw = random.Random(len(letters))
    counts = {"".join(draw.choices(letters, k=draw.randint(3, 8))): draw.choice([2, 3, 20, 31, 300, 4000]) for _ in range(count)}
    assert variants(spark, counts) == brute_force(counts)


def test_long_chains_ties_and_long_words(spark):
    counts = {"a" * size: 2 * 10 ** (size - 7) for size in range(7, 16)}  # each is a form of the one before
    counts |= {"mistake": 2, "mistbke": 50, "mistcke": 50, "x" * 30_000: 3, "x" * 29_999 + "y": 30}
    assert variants(spark, counts) == brute_force(counts)


def test_no_words_give_an_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "Spelling spelling SPELLING spéllings", "short words only", "naïveté÷naïveté Éxample-example x1example",
             "abcdefg" * 3000 + " " + "abcdefg" * 3000]
    rows = [(doc_id, text, "x") for doc_id in (None, 1, 1, 2) for text in texts]
    expected = Counter("".join(c.lower() if c.isascii() else c for c in run)
                       for _, text, _ in rows for run in re.findall("[A-Za-zÀ-ÿ]{7,}", text or ""))
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    assert dict(map(tuple, count_words(letter_runs(docs)).collect())) == {w: n for w, n in expected.items() if n > 1}
