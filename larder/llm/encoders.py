"""Encoding texts word by word with public tokenizers.

Byte-pair merges never cross the gap between two words, so a text's tokens are
those of its words, each taken with the space before it.  A worker remembers
the words it has encoded, and passes only new ones to the tokenizer, in one
batch.  A text with other white space beside a space has no such gaps
everywhere; it is cut at its safe gaps only, into long parts.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

REMEMBERED_WORDS = 1_000_000
LONG_WORD = 100
PART_CHARS = 50_000
WORDS_A_CALL = 2000
SPACE = "Ġ"  # how byte-level vocabularies write a space
SAFE_GAP = re.compile(r"(?<=[^\s▁]) (?=[^\s])")


def read_model(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's content, to be sent to the tasks; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def parts_of(text: str, limit: int = PART_CHARS) -> list[str]:
    """``text`` cut at safe gaps into parts of about ``limit`` characters; the gaps' spaces are dropped."""
    parts, start = [], 0
    for gap in SAFE_GAP.finditer(text):
        if gap.start() - start >= limit:
            parts.append(text[start:gap.start()])
            start = gap.end()
    return [*parts, text[start:]]


def only_letters(word: str) -> bool:
    """Whether a word has only letters, also once a tokenizer has composed and lower-cased it."""
    return word.isalpha() and (word.isascii() or normalize("NFC", word).lower().isalpha())


class WordEncoder:
    """Encodes texts by their words; subclasses say how a batch of parts is encoded and joined."""

    def __init__(self):
        self.known: dict[str, object] = {}

    def encode_parts(self, parts: list[str], after_gap: bool) -> list:
        """One value for each part; ``after_gap`` parts follow a space that was cut off."""
        raise NotImplementedError

    def encode_words(self, words: list[str]) -> list:
        """One value for each word that follows a space."""
        return self.encode_parts(words, True)

    def join(self, values: Iterable):
        """The value of a whole text from those of its parts."""
        raise NotImplementedError

    def encode(self, texts: list[str | None]) -> list:
        """One value for each text; NULL counts as empty."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known, split = self.known, [(text or "").split(" ") for text in texts]
        firsts = self.encode_parts([words[0] for words in split], False)
        new = list(set(chain.from_iterable(words[1:] for words in split)).difference(known))
        plain = [w for w in new if w and w == w.strip() and w[-1] != "▁"]
        known.update(dict.fromkeys(new))
        known.update(zip(plain, self.encode_words(plain)))
        values = []
        for text, words, first in zip(texts, split, firsts):
            own = [first, *map(known.__getitem__, words[1:])]
            if None in own or words[0][-1:].isspace() or words[0][-1:] == "▁" or len(words) > 1 and not words[0]:
                start, *rest = parts_of(text)
                own = [*self.encode_parts([start], False), *self.encode_parts(rest, True)]
            values.append(self.join(own))
        for word in new:
            if len(word) > LONG_WORD:
                del known[word]
        return values


class IdEncoder(WordEncoder):
    """Token ids as little-endian unsigned integers, of two bytes where the vocabulary allows."""

    def __init__(self, model: bytes):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(model.decode())
        self.dtype = id_type(self.tokenizer.get_vocab_size())
        self.word_end = json.loads(model)["model"].get("end_of_word_suffix")
        self.drops_space = not self.tokenizer.encode(" \n", add_special_tokens=False).ids
        self.at_border = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.at_border[number] = token.endswith(self.word_end) if self.word_end else token.startswith(SPACE)

    def encode(self, texts):
        """One value for each text; NULL counts as empty.

        Arrow splits the texts, numbers their distinct words and lines up the
        words' ids, so Python handles each distinct word once.
        """
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known, cut = self.known, [(text or "").partition(" ") for text in texts]
        firsts = self.encode_parts([first for first, _, _ in cut], False)
        rests = pa.array([rest if gap else None for _, gap, rest in cut], pa.large_string())
        split = pc.split_pattern(pc.replace_substring(rests, "\n", " ") if self.drops_space else rests, " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in distinct if word not in known]
        plain = [word for word in new if word and word == word.strip() and word[-1] != "▁"]
        known.update(dict.fromkeys(new))
        known.update(zip(plain, self.encode_words(plain)))
        if self.drops_space:
            known[""] = b""
        ids = pa.array(map(known.__getitem__, distinct), pa.large_binary()).take(words.indices)
        borders = split.offsets.to_numpy()
        ends = np.frombuffer(ids.buffers()[1], np.int64)[borders].tolist() if len(ids) else [0] * len(borders)
        packed = memoryview(ids.buffers()[2] or b"")
        unsafe = np.diff(np.append(0, np.cumsum(ids.is_null().to_numpy(zero_copy_only=False)))[borders]).tolist()
        values = []
        for text, (head, gap, _), first, start, end, gaps in zip(texts, cut, firsts, ends, ends[1:], unsafe):
            if gaps or head[-1:].isspace() or head[-1:] == "▁" or gap and not head:
                start, *rest = parts_of(text)
                values.append(b"".join([*self.encode_parts([start], False), *self.encode_parts(rest, True)]))
            else:
                values.append(first + packed[start:end])
        for word in new:
            if len(word) > LONG_WORD:
                del known[word]
        return values

    def encode_parts(self, parts, after_gap):
        encoded = self.tokenizer.encode_batch_fast([" " + p for p in parts] if after_gap else parts,
                                                   add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in encoded]

    def encode_words(self, words):
        """Letters and the punctuation after them never merge, so each stem and each ending is encoded once."""
        stems = [word.rstrip(string.punctuation) for word in words]
        stems = [stem if only_letters(stem) else word for stem, word in zip(stems, words)]
        endings = [word[len(stem):] for stem, word in zip(stems, words)]
        ids = {stem: self.known.get(stem) for stem in stems}
        new = [stem for stem, own in ids.items() if own is None]
        letters = [stem for stem in new if stem.isalpha()]
        for start in range(0, len(letters), WORDS_A_CALL):
            part = letters[start:start + WORDS_A_CALL]
            ids.update(zip(part, self.encode_joined(part)))
        others = [stem for stem in new if ids[stem] is None]
        ids.update(zip(others, self.encode_parts(others, True)))
        ends = list(set(endings))
        ending_ids = dict(zip(ends, self.encode_parts(ends, False)))
        return [ids[stem] + ending_ids[ending] for stem, ending in zip(stems, endings)]

    def encode_joined(self, words: list[str]) -> list[bytes]:
        """Words of letters encoded as one text, whose ids are cut where a token begins or ends a word."""
        text = " " + " ".join(words)
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)
        borders = np.flatnonzero(self.at_border[ids])
        if len(borders) != len(words):  # a letter that the tokenizer takes apart
            return self.encode_parts(words, True)
        edges = np.append(0, borders + 1) if self.word_end else np.append(borders, len(ids))
        packed, edges = ids.tobytes(), (edges * ids.itemsize).tolist()
        return [packed[start:end] for start, end in zip(edges, edges[1:])]


class LengthEncoder(WordEncoder):
    """Numbers of tokens by a sentence-piece model, which itself puts a space before a text."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.tokenizer = SentencePieceProcessor(model_proto=model)
        pieces = map(self.tokenizer.id_to_piece, range(self.tokenizer.vocab_size()))
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("this model has pieces that span words")

    def encode_parts(self, parts, after_gap):
        return list(map(len, self.tokenizer.encode(parts, num_threads=1))) if parts else []

    def join(self, values):
        return sum(values)


def id_type(vocabulary: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


@lru_cache(maxsize=2)
def id_encoder(model: bytes) -> IdEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return IdEncoder(model)


@lru_cache(maxsize=2)
def length_encoder(model: bytes) -> LengthEncoder:
    return LengthEncoder(model)


def byte_slices(texts, limit: int = 4_000_000):
    """Consecutive ``(start, stop)`` row ranges of an Arrow string column with about ``limit`` bytes each."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield start, stop
        start = stop
