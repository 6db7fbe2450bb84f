"""Byte-pair encoding against the tokenizers library; all texts here are invented for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ratewise.llm import bpe
from ratewise.sources.tables import read_table

SCHEMA = "doc_id long, text string, ids string"
PARTS = ["a", "the", " ", "  ", "\n", "\t", "'s", "'ll", "'S", "9", "½", "é", "ß", "漢字", "ア", "🙂", "‍", "́", "…", "--", "!?", "\x1c",
         " ", "　", "՘", "Ɤ", "ſ", "<|endoftext|>", "<|endof", "Ġ", "aaaa", "ing", " ", "\r\n", "x" * 90]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)


def test_ids_and_texts_equal_the_library(path):
    rng, plain = random.Random(3), Tokenizer.from_file(path)
    encoder, decoder = bpe.TextEncoder(path, limit=500), bpe.TextDecoder(path, step=7)
    for _ in range(20_000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 12)))
        expected = plain.encode(text, add_special_tokens=False).ids
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == expected, repr(text)
        assert decoder.decode(ids) == plain.decode(expected, skip_special_tokens=False)


def test_pieces_longer_than_the_window(path):
    rng, plain = random.Random(4), Tokenizer.from_file(path)
    encoder = bpe.TextEncoder(path)
    letters = [t for t in plain.get_vocab() if t.isascii() and t.isalpha()]
    texts = ["a" * 5001, "-=" * 3000, "0" * 4000] + ["".join(rng.choice(letters) for _ in range(900)) for _ in range(60)]
    texts += ["".join(rng.choice("etaoin") for _ in range(3000)) for _ in range(20)]
    assert 1 < encoder.transducer.lookahead < 500
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_broken_characters_are_replaced(path):
    rng, plain, decoder = random.Random(5), Tokenizer.from_file(path), bpe.TextDecoder(path, step=3)
    for _ in range(5000):
        ids = [rng.randrange(256) for _ in range(rng.randint(0, 9))]
        assert decoder.decode(np.array(ids, "<u4").tobytes()) == plain.decode(ids, skip_special_tokens=False)


def test_every_document_comes_back(spark, small_root, odd_root, path):
    plain = Tokenizer.from_file(path)
    for root in (small_root, odd_root):
        expected = []
        for row in read_table(spark, root, "documents").select("doc_id", "text").collect():
            ids = np.array(plain.encode(row.text or "", add_special_tokens=False).ids, "<u4")
            expected.append((row.doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((row.text or "").encode()).hexdigest()))
        key = lambda r: tuple(map(str, r))
        assert sorted(map(tuple, bpe.encoded_documents(spark, root).collect()), key=key) == sorted(expected, key=key)


def test_columns_of_odd_rows(spark, path):
    rows = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (None, "", None), (2, "a b", "x")], SCHEMA)
    got = rows.select("ids", bpe.token_ids("text", path).alias("found")).select("found", bpe.token_text("found", path).alias("text")).collect()
    assert sorted((len(r.found), r.text) for r in got) == [(0, ""), (0, ""), (0, ""), (8, "a b")]
    assert rows.limit(0).select(bpe.token_ids("text", path)).count() == 0
