"""Byte-pair encoding and decoding as streams, in constant memory.

*Encoding.*  Merges apply in the order of the merge list, so text that is still to
come can change tokens only a bounded way back: each later merge moves the
border of what it may change by one token at most.  ``sufficient_lookahead``
follows that border through the merge list and gives the bound in bytes.  The
encoder takes text in slices of any size and emits each token once that many
bytes after it are known, or the piece of text that it belongs to has ended.

*Decoding.*  Tokens stand for bytes, and a character's bytes may be spread over
several tokens.  The decoder emits a character once its last byte has arrived.

NULL and empty texts have no tokens.  Strings of added tokens inside a text
become those tokens.  Texts may be of any length; repeated rows are treated
alike, an empty table gives an empty one, and columns of the input named like a
result column are replaced.
"""

from __future__ import annotations

import codecs
import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from larder.llm.encoders import byte_slices, read_model
from larder.sources.tables import read_table

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RUNS = [regex.compile(kind) for kind in (r"\p{L}*", r"\p{N}*", r"[^\s\p{L}\p{N}]*", r"\s*")]
LONG_PIECE = 200
REMEMBERED_PIECES = 500_000
SLICE = 65_536
ID = np.dtype("<u4")


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself, if it is visible."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(others)) for byte in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """How many bytes back from its end a text's tokens may depend on what follows.

    ``border[t]`` is the farthest that the first uncertain token can lie from
    the end while it may be ``t``.  A merge with the certain token before it
    makes that one uncertain too.
    """
    border = {character: 0 for character in byte_characters()}
    for left, right in merges:
        reached = [border[left]] if left in border else []
        if right in border:
            reached.append(border[right] + len(left))
            border[left] = max(reached)
        if reached:
            border[left + right] = max(reached + [border.get(left + right, 0)])
    return max(border.values())


class BytePairs:
    """A byte-level vocabulary with its merges; remembers the pieces of text that it has encoded."""

    def __init__(self, model: bytes):
        content = json.loads(model)
        own, added = content["model"], content["added_tokens"]
        ids = own["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in own["merges"]]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added) or content["normalizer"]:
            raise ValueError("only byte-level vocabularies with plain added tokens are supported")
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges)
        characters = byte_characters()
        self.symbols = [ids[c] for c in characters]
        self.added = {t["content"]: t["id"] for t in added}
        value = {c: byte for byte, c in enumerate(characters)}
        self.token_bytes = [b""] * (1 + max([*ids.values(), *self.added.values()]))
        for token, number in ids.items():
            self.token_bytes[number] = bytes(value[c] for c in token)
        for token, number in self.added.items():
            self.token_bytes[number] = token.encode()
        self.known = _Pieces(self)

    def merge(self, data: bytes) -> list[int]:
        """The tokens of one piece: the merge of lowest rank first, the leftmost of equal ones."""
        tokens = [self.symbols[byte] for byte in data]
        end, merges = len(tokens), self.merges
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        waiting = [(*merges[pair], place) for place, pair in enumerate(zip(tokens, tokens[1:])) if pair in merges]
        heapq.heapify(waiting)
        while waiting:
            rank, merged, place = heapq.heappop(waiting)
            other = after[place]
            if other >= end or merges.get((tokens[place], tokens[other])) != (rank, merged):
                continue
            tokens[place], tokens[other] = merged, None
            after[place] = following = after[other]
            if following < end:
                before[following] = place
                if (merged, tokens[following]) in merges:
                    heapq.heappush(waiting, (*merges[merged, tokens[following]], place))
            previous = before[place]
            if previous >= 0 and (tokens[previous], merged) in merges:
                heapq.heappush(waiting, (*merges[tokens[previous], merged], previous))
        return [token for token in tokens if token is not None]


class _Pieces(dict):
    """The packed ids of each piece, computed when first asked for."""

    def __init__(self, pairs: BytePairs):
        super().__init__()
        self.pairs = pairs

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.pairs.merge(piece.encode()), ID).tobytes()
        if len(piece) <= LONG_PIECE:
            self[piece] = ids
        return ids


class Encoder:
    """Encodes one text given in slices; ``feed`` and ``finish`` return packed ids that are final."""

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        self.held = ""  # text whose pieces are not certain yet
        self.run: regex.Pattern | None = None  # what the long piece being read consists of
        self.tail = b""  # bytes of that piece whose tokens are not certain yet
        if len(pairs.known) > REMEMBERED_PIECES:
            pairs.known.clear()

    def feed(self, text: str) -> bytes:
        text, found = self.held + text, []
        for token, number in self.pairs.added.items():
            while token in text:
                before, text = text.split(token, 1)
                found += [self._pieces(before, True), number.to_bytes(4, "little")]
        # An added token may have begun at the very end.
        begun = max((size for token in self.pairs.added for size in range(1, len(token)) if text.endswith(token[:size])),
                    default=0)
        certain = len(text) - begun
        found.append(self._pieces(text[:certain], False))
        self.held += text[certain:]
        return b"".join(found)

    def finish(self) -> bytes:
        return self._pieces(self.held, True)

    def _pieces(self, text: str, ended: bool) -> bytes:
        """Ids of the pieces of ``text``; unless it has ``ended``, those that may go on are held."""
        self.held, found = "", b""
        if self.run:
            end = self.run.match(text).end()
            goes_on = end == len(text) and not ended
            if self.run is RUNS[3] and end and (goes_on or end < len(text)):
                end -= 1  # the last blank belongs to what follows
            found = self._long_piece(text[:end], not goes_on)
            text = text[end:]
            if goes_on:
                self.held = text
                return found
        pieces = PIECES.findall(text)
        if pieces and not ended:
            self.held = pieces.pop()
            if len(self.held) == 1 and pieces and pieces[-1] == "'":  # "'l" may become "'ll"
                self.held = pieces.pop() + self.held
        found += b"".join(map(self.pairs.known.__getitem__, pieces))
        if len(self.held) > LONG_PIECE:
            piece, self.held = self.held, ""
            self.run = next(run for run in RUNS if run.fullmatch(piece, 1))
            if self.run is RUNS[3]:
                piece, self.held = piece[:-1], piece[-1]
            found += self._long_piece(piece, False)
        return found

    def _long_piece(self, text: str, ended: bool) -> bytes:
        """Ids of the piece being read, up to where what follows may still change them."""
        data = self.tail + text.encode()
        tokens = self.pairs.merge(data)
        if ended:
            self.run, self.tail = None, b""
        else:
            ends = np.cumsum([len(self.pairs.token_bytes[token]) for token in tokens])
            stable = int(np.searchsorted(ends, len(data) - self.pairs.lookahead, "right"))
            self.tail = data[int(ends[stable - 1]) if stable else 0:]
            tokens = tokens[:stable]
        return np.array(tokens, ID).tobytes()


class Decoder:
    """Decodes one text given as packed ids; bytes that form no character become U+FFFD."""

    def __init__(self, pairs: BytePairs):
        self.token_bytes = pairs.token_bytes
        self.text = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: bytes, last: bool = False) -> str:
        return self.text.decode(b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, ID).tolist())), last)


@lru_cache(maxsize=2)
def byte_pairs(model: bytes) -> BytePairs:
    return BytePairs(model)


def encode_text(pairs: BytePairs, text: str | None) -> bytes:
    encoder, text = Encoder(pairs), text or ""
    found = [encoder.feed(text[start:start + SLICE]) for start in range(0, len(text), SLICE)]
    return b"".join([*found, encoder.finish()])


def decode_ids(pairs: BytePairs, ids: bytes | None) -> str:
    decoder, ids = Decoder(pairs), ids or b""
    found = [decoder.feed(ids[start:start + 4 * SLICE]) for start in range(0, len(ids), 4 * SLICE)]
    return "".join([*found, decoder.feed(b"", True)])


def _replace_column(rows: DataFrame, source: str, target: str, kind, model: bytes, convert) -> DataFrame:
    """``rows`` with ``target`` in place of ``source``, each value converted by the vocabulary of ``model``."""
    own = [f for f in rows.schema if f.name.lower() not in (source.lower(), target.lower())]
    schema = StructType([*own, StructField(target, kind)])

    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(model)
        for batch in batches:
            values = batch.column(batch.num_columns - 1)
            for start, stop in byte_slices(values):
                part = batch.slice(start, stop - start)
                new = pa.array([convert(pairs, value.as_py()) for value in part.columns[-1]],
                               pa.string() if isinstance(kind, StringType) else pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], new], names=schema.names)

    return rows.select(*[F.col(f"`{f.name}`") for f in own], F.col(source)).mapInArrow(converted, schema)


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with ``ids``, little-endian unsigned 32-bit integers, in place of ``text``."""
    return _replace_column(docs, text, ids, BinaryType(), model, encode_text)


def decode_texts(docs: DataFrame, model: bytes, ids: str = "ids", text: str = "text") -> DataFrame:
    """``docs`` with ``text`` in place of ``ids``."""
    return _replace_column(docs, ids, text, StringType(), model, decode_ids)


def document_round_trips(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, checksums of the ids and of the decoded text."""
    model = read_model("byte_bpe_50k.json", tokenizer_folder)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, model).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    decoded = decode_texts(encoded, model)
    return decoded.select("doc_id", "n_tokens", "ids_sha256",
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
