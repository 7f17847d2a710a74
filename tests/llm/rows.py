"""Small document tables with odd rows, made up for the tests."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " ", "\n\n", "one", "a  b", " lead", "trail ", "é ü\x0bß", "x y z", "tab\tnext\nline",
             "same same same same same same same same same same same same", "w" * 5000, "long word " * 3000,
             "<|endoftext|> a <s> b", "### $$$ a b c d e f g h i j k"]


def texts(count: int, seed: int = 1) -> list[str]:
    """Texts of random words, some sharing lines."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(400)]
    line = " ".join(draw.choices(vocabulary, k=12))
    made = []
    for number in range(count):
        words = draw.choices(vocabulary, k=draw.choice([5, 40, 200]))
        made.append(" ".join(words) + ("\n" + line if number % 3 == 0 else ""))
    return made


def documents(spark, count: int = 60):
    """Odd rows, ordinary ones, near copies, a repeated row, a repeated id and a NULL id, with extra columns."""
    plain = texts(count)
    near = [" ".join([*text.split(" ")[:-1], "changed"]) for text in plain[:20]]
    rows = [(i, text, f"s{i % 4}" if i % 7 else None, i) for i, text in enumerate([*ODD_TEXTS, *plain, *near, *plain[:5]])]
    rows += [rows[30], (31, "another text with a used id", "s1", 0), (None, "a text without an id", "s2", 0)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
