import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from larder.llm.byte_pairs import ID, BytePairs, Decoder, Encoder, decode_texts, encode_texts
from larder.llm.encoders import read_model

PARTS = ["a", "b", "'s", "'ll", "'", "l", " ", "  ", "\n", "\t", "é", "漢", "字", "1", "22", "!", "!!", "<|endoftext|>",
         "<|end", "<|", "|>", "the", "ing", "😀", "-----", "aaaa", "\r\n", "　"]


@pytest.fixture(scope="module")
def model():
    return read_model("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def pairs(model):
    return BytePairs(model)


@pytest.fixture(scope="module")
def tokenizer(model):
    return Tokenizer.from_str(model.decode())


def encode(pairs, text, size):
    encoder = Encoder(pairs)
    found = [encoder.feed(text[start:start + size]) for start in range(0, len(text), size)]
    return np.frombuffer(b"".join([*found, encoder.finish()]), ID).tolist()


def test_slices_of_any_size_give_the_tokens_of_the_whole_text(pairs, tokenizer):
    chosen = random.Random(1)
    for _ in range(500):
        text = "".join(chosen.choices(PARTS, k=chosen.randint(0, 30)))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert all(encode(pairs, text, size) == expected for size in (1, 2, 3, 1000)), text


@pytest.mark.parametrize("characters", ["ab", "etaoinshrdlu", "0123456789", " \n", " ", "=-_*", "漢字日本語", "qwertyuiop"])
def test_long_pieces_are_emitted_as_they_become_certain(pairs, tokenizer, characters):
    chosen = random.Random(2)
    for end in ("", " ", "z", "\n x"):
        text = "x " + "".join(chosen.choices(characters, k=3000)) + end
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        for size in (61, 1000):
            assert encode(pairs, text, size) == expected
    encoder, held = Encoder(pairs), 0
    for _ in range(40):
        encoder.feed("".join(chosen.choices(characters, k=500)))
        held = max(held, len(encoder.tail) + len(encoder.held))
    assert held <= 500


def test_any_ids_decode_as_by_the_tokenizer(pairs, tokenizer):
    chosen = random.Random(3)
    for _ in range(500):
        ids = [chosen.randrange(50_257) for _ in range(chosen.randint(0, 20))]
        decoder = Decoder(pairs)
        text = "".join(decoder.feed(np.array([number], ID).tobytes()) for number in ids) + decoder.feed(b"", True)
        assert text == tokenizer.decode(ids, skip_special_tokens=False)


def test_tables_come_back_unchanged(spark, model):
    rows = [(1, "two words"), (1, "two words"), (None, None), (2, ""), (3, "é漢😀 <|endoftext|> x" * 3000)]
    docs = spark.createDataFrame([(*row, 5) for row in rows], "doc_id long, text string, ids int")
    back = decode_texts(encode_texts(docs, model), model)
    assert back.columns == ["doc_id", "text"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(((i, t or "") for i, t in rows), key=str)
    assert encode_texts(docs.limit(0), model).collect() == []
