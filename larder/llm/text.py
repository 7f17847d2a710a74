"""Column expressions over whole texts, shared by the corpus operators.

A word is a run of characters other than the space and the control
characters U+0009 to U+000D.  NULL texts have no words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

SPACES = r"[\x20\x09-\x0D]+"
CHUNK = 64


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def chunks(values: Column) -> Column:
    """A non-empty array cut into arrays of ``CHUNK`` values, the last one shorter."""
    last = F.floor((F.size(values) - 1) / CHUNK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(values, i * CHUNK + 1, F.lit(CHUNK)))


def running(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Every result on the way of folding a non-empty array with the associative ``step``.

    Appending to an array copies it, so values are folded within chunks first
    and the chunks' results after that.
    """
    def fold(own: Column) -> Column:
        return F.aggregate(F.slice(own, F.lit(2), F.size(own)), F.array(own[0]), lambda done, value: F.concat(
            done, F.array(step(F.element_at(done, -1), value))))

    def connected(parts: Column) -> Column:
        return bind(fold(F.transform(parts, lambda part: F.element_at(part, -1))), lambda before: F.flatten(F.transform(
            parts, lambda part, i: F.when(i == 0, part).otherwise(
                F.transform(part, lambda value: step(F.get(before, i - 1), value))))))

    return bind(F.transform(chunks(values), fold), connected)


def words(text: Column) -> Column:
    """The words of a text in order, an empty array for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def count_characters(text: Column, character_class: str) -> Column:
    """How many characters of a text belong to a regular-expression class such as ``[#*]``."""
    others = "[^" + character_class[1:-1] + "]+"
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), others, "")).cast("long")


def repeated_window_words(tokens: Column, width: int = 5) -> Column:
    """Words lying in a window of ``width`` words that occurs at least twice in the same array.

    Windows are compared by 64-bit hashes.  Texts whose windows all differ,
    nearly all of them, stop after one distinct count.
    """
    def hashes_of_windows(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - width),
                           lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(width)]))

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bind(ordered, lambda s: F.filter(
            s, lambda e, j: (e["h"] == F.get(s, j - 1)["h"]) | (e["h"] == F.get(s, j + 1)["h"])))
        starts = F.sort_array(F.transform(repeated, lambda e: e["i"]))
        first = F.struct(F.lit(0).alias("words"), F.lit(-width).alias("last"))
        return F.aggregate(starts, first, lambda acc, i: F.struct(
            (acc["words"] + F.least(F.lit(width), i - acc["last"])).alias("words"), i.alias("last")))["words"]

    windows = bind(F.transform(tokens, lambda w: F.xxhash64(w)), hashes_of_windows)
    counted = bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0)
                   .otherwise(F.coalesce(covered(w), F.lit(0))))
    return F.when(F.size(tokens) <= width, 0).otherwise(counted).cast("long")
