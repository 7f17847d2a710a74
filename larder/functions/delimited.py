"""The delivered files' text dialect: one delimiter per entity, '"' quotes.

A field that starts with '"' is quoted.  Inside it '\\"' and '""' each
stand for one '"', delimiters and line breaks are literal, and the field
ends at a '"' followed by the delimiter or the end of the record.  An empty
unquoted field is NULL; an empty quoted field is ''.  Nothing is trimmed.

These are plain per-value helpers; Spark applies them in Arrow batches.
"""

from __future__ import annotations

QUOTE = '"'
BACKSLASH = "\\"


def _quoted(text: str, i: int, delim: str, buf: list) -> tuple[int, bool]:
    """Read a quoted field's body from ``i``; return (next index, closed)."""
    n = len(text)
    while i < n:
        c = text[i]
        if c == BACKSLASH and i + 1 < n and text[i + 1] == QUOTE:
            buf.append(QUOTE)
            i += 2
        elif c == QUOTE:
            nxt = text[i + 1] if i + 1 < n else None
            if nxt is None or nxt == delim or nxt == "\n":
                return i + 1, True
            if nxt == QUOTE:
                buf.append(QUOTE)
                i += 2
            else:
                buf.append(QUOTE)
                i += 1
        else:
            buf.append(c)
            i += 1
    return i, False


def ends_inside_quotes(line: str, delim: str, starts_inside: bool) -> bool:
    """Whether a quoted field is still open at the end of ``line``.

    ``starts_inside`` says whether the line continues a quoted field opened
    on an earlier line of the same record.
    """
    i, n = 0, len(line)
    if starts_inside:
        i, closed = _quoted(line, 0, delim, [])
        if not closed:
            return True
        if i >= n:
            return False
        i += 1  # the delimiter after the closing quote
    while True:
        if i < n and line[i] == QUOTE:
            i, closed = _quoted(line, i + 1, delim, [])
            if not closed:
                return True
        else:
            while i < n and line[i] != delim:
                i += 1
        if i >= n:
            return False
        i += 1


def split_record(text: str, delim: str) -> list:
    """The fields of one record; NULL for an empty unquoted field."""
    fields = []
    i, n = 0, len(text)
    while True:
        if i < n and text[i] == QUOTE:
            buf: list = []
            i, _ = _quoted(text, i + 1, delim, buf)
            fields.append("".join(buf))
        else:
            j = i
            while j < n and text[j] != delim:
                j += 1
            fields.append(text[i:j] if j > i else None)
            i = j
        if i >= n:
            return fields
        i += 1
