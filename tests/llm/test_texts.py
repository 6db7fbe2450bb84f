"""Toxicity, personal data and token operators; all texts here are invented for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratewise.llm import lexicon, packing, personal_data, segments, token_counts, toxicity
from ratewise.llm.tokens import WordTokens, vocabulary_path
from ratewise.session import scratch_path
from ratewise.sources.tables import read_table

SCHEMA = "doc_id long, text string, ids string, score int"
ODD = ["", None, "a.b. c,d... 'S it's x's. ΣΑΣ Ünïcodé.  x\x1cy", "ab.\r\ncd", "<|endoftext|> hi", "é. É,", "9.", "word " * 3000]


def edits(a, b):
    """Edit distance with swaps of neighbours."""
    table = {(i, 0): i for i in range(len(a) + 1)} | {(0, j): j for j in range(len(b) + 1)}
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            table[i, j] = min(table[i - 1, j] + 1, table[i, j - 1] + 1, table[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                table[i, j] = min(table[i, j], table[i - 2, j - 2] + 1)
    return table[len(a), len(b)]


def test_automaton_agrees_with_edit_distance():
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abc") for _ in range(rng.randint(3, 8)))
    entries = sorted({word() for _ in range(12)})
    automaton = lexicon.LexiconAutomaton(entries)
    for _ in range(4000):
        w = word()
        begins = any(w.startswith(e) for e in entries)
        close = any(w[0] == e[0] and len(e) >= 5 and edits(w, e) == 1 for e in entries)
        found = automaton.find(w)
        assert (found is not None and found[1] == 0) == begins, w
        if not begins:
            assert (found is not None) == close, w


def test_quoted_words_count_less():
    words = lexicon.KnownWords(lexicon.LexiconAutomaton(["nitwit"]))
    model = toxicity.ToxicityModel(["nitwit"], [6.0], [3.0], -3.0, 1.0)
    score = lambda text: model.score(words.hits(text))
    assert score("you nitwit") > score("you niwtit") >= 0.5 > score('they wrote "nitwit" there') > score("you") == score("")


def test_toxicity_on_held_out_labels(spark):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = toxicity.document_toxicity(spark, root).join(read_table(spark, root, "labels"), "doc_id").where("held_out")
    counts = {(r.toxic, r.predicted): r["count"] for r in got.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] / (counts[1, 1] + counts.get((1, 0), 0)) > 0.85
    assert counts.get((0, 1), 0) / counts[0, 0] < 0.01
    docs = read_table(spark, root, "documents")
    model = toxicity.learn_toxicity(docs, read_table(spark, root, "labels").where(~toxicity.held_out("doc_id")))
    texts = [("you are an idoit",), ("you are an 1diot",), ('they wrote "idoit" there',), ("you are an editor",)]
    misspelled, alike, quoted, clean = (r[0] for r in spark.createDataFrame(texts, "text string").select(toxicity.toxicity_score(model)).collect())
    assert min(misspelled, alike) >= 0.5 > quoted > clean


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(ODD)] + [(None, "x", None, 1), (3, "x", None, 1)], SCHEMA)
    labels = spark.createDataFrame([(0, 1), (None, 1), (2, None), (3, 0), (3, 0), (3, 7)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        model = toxicity.learn_toxicity(docs, known)
        scores = [r[0] for r in docs.select(toxicity.toxicity_score(model)).collect()]
        assert len(scores) == len(ODD) + 2 and all(0 <= s < 0.5 for s in scores)
    assert docs.limit(0).select(toxicity.toxicity_score(model)).count() == 0


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
NUMBERS = {"ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
           "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")}


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    good = {"ip": lambda m: all(int(p) <= 255 for p in m[0].split(".")),
            "card": lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m)), "phone": lambda m: 10 <= len(digits(m)) <= 15}
    found = [("email", *m.span()) for m in EMAIL.finditer(text)]
    found += [(kind, *m.span()) for kind, rule in NUMBERS.items() for m in rule.finditer(text) if good[kind](m)]
    return sorted(found, key=lambda s: (s[1], segments.KINDS.index(s[0])))


def test_rules_match_their_plain_patterns(spark, odd_root):
    rng = random.Random(4)
    parts = ["a", "b.c", "@", "@x.y", ".", "-", "_", " ", "  ", "+", "(", ")", "1", "12", "255", "256", "4111 1111 1111 1111",
             "0", "+1 (017) 555-7713", "10.0.0.1", "é", "\n", "d@e-f.gh.i"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(20_000)]
    texts += [r.text or "" for r in read_table(spark, odd_root, "documents").select("text").collect()]
    for text in texts:
        assert personal_data.rule_spans(text) == plain_spans(text), text


def test_model_learns_other_spellings():
    rng = random.Random(6)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    examples = [(f"({number(3)}) {number(3)}-{number(4)}", "phone") for _ in range(30)]
    examples += [(f"{rng.choice(['jo', 'ana.b', 'x9'])} (at) {rng.choice(['mail', 'host7'])} (dot) example", "email") for _ in range(30)]
    model = segments.fit_segments([(t, [(kind, 0, len(t))]) for t, kind in examples] + [(number(16), []) for _ in range(30)])
    assert model.decode("(212) 555-0147") == [("phone", 0, 14)]
    assert model.decode("kim (at) site (dot) example") == [("email", 0, 27)]
    assert model.decode("1234567812345678") == [] == model.decode("")


def test_other_spellings_are_found_in_long_lists_and_next_to_rules(spark):
    import os
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "documents")
    model = personal_data.learn_segments(docs)
    numbers = " ".join(f"{200 + k}-555-{1000 + 37 * k:04d}" for k in range(24))
    expected = {"write to kim (at) mail (dot) com": ["kim (at) mail (dot) com"], "john[at]mail.com": ["john[at]mail.com"],
                "kim (at) mail (dot) co (dot) uk": ["kim (at) mail (dot) co (dot) uk"], "10.0.0.1 (212) 555-0147": ["(212) 555-0147"],
                "4111 1111 1111 1111 (212) 555-0147": ["(212) 555-0147"], numbers: numbers.split(), "on 2024-01-02 10:11:12": []}
    for text, values in expected.items():
        found = personal_data.learned_spans(text, personal_data.rule_spans(text), model)
        assert [text[start:end] for _, start, end in found] == values


def test_counts_and_checksum_of_registered_spans(spark, small_root):
    import hashlib
    texts = {r.doc_id: r.text or "" for r in read_table(spark, small_root, "documents").collect()}
    for r in personal_data.document_personal_data(spark, small_root).collect():
        spans = plain_spans(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == kind for s in spans) for kind in segments.KINDS]
        assert r.base_sha256 == hashlib.sha256(personal_data.written(spans).encode()).hexdigest()


def test_personal_data_of_odd_rows(spark):
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(ODD)] + [(None, "me@host.example", None, 1)], SCHEMA)
    got = personal_data.personal_data(docs, personal_data.learn_segments(docs)).collect()
    assert [r.base for r in got if r.doc_id is None] == ["email:0:15"] and len(got) == len(ODD) + 1
    empty = docs.limit(0)
    assert personal_data.personal_data(empty, personal_data.learn_segments(empty)).count() == 0


def test_word_ids_equal_the_tokenizer(spark, small_root):
    words, plain = WordTokens(vocabulary_path(), limit=500), Tokenizer.from_file(vocabulary_path())
    for text in [t for t in ODD if t] + [r.text for r in read_table(spark, small_root, "documents").collect()]:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_first_fit_takes_the_first_bin_with_room():
    rng = random.Random(1)
    lengths = [rng.randint(1, 100) for _ in range(300)]
    room, expected = [], []
    for length in lengths:
        k = next((k for k, r in enumerate(room) if r >= length), len(room))
        room += [100] * (k == len(room))
        expected.append((k, 100 - room[k]))
        room[k] -= length
    assert packing.first_fit(lengths, 100) == expected


@pytest.mark.parametrize("capacity", [2048, 64])
def test_packed_pieces_give_the_documents_back(spark, small_root, capacity):
    docs = read_table(spark, small_root, "documents").select("doc_id", "text").union(
        spark.createDataFrame([(10_000 + k, t) for k, t in enumerate(ODD)], "doc_id long, text string"))
    words = WordTokens(vocabulary_path())
    pieces = packing.pack_documents(docs, vocabulary_path(), capacity=capacity, group_chars=100_000).collect()
    texts, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert len(texts.setdefault(p.doc_id, b"")) == 4 * p.start and len(p.ids) == 4 * p.length > 0
        texts[p.doc_id] += p.ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert texts == {r.doc_id: words.encode(r.text) + b"\1\0\0\0" for r in docs.collect()}
    padding = 0
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= capacity
        padding += capacity - ends[-1] if ends[-1] & ends[-1] - 1 else 0
    assert padding < 0.01 * sum(p.length for p in pieces)
    assert packing.pack_documents(docs.limit(0), vocabulary_path()).count() == 0


def test_counts_from_token_files(spark, small_root):
    docs = read_table(spark, small_root, "documents")
    words = WordTokens(vocabulary_path())
    got = {r.doc_id: r.n_tokens for r in token_counts.document_token_counts(spark, small_root).collect()}
    assert got == {r.doc_id: len(words.encode(r.text)) // 4 for r in docs.collect()}


def test_documents_that_cross_blocks(spark):
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(ODD)], SCHEMA).coalesce(1)
    path = scratch_path(spark, "token-test")
    token_counts.write_token_files(docs, path, vocabulary_path())
    counts = [[r.n_tokens for r in token_counts.count_tokens(spark, path, block_tokens=size).orderBy("place").collect()]
              for size in (1, 7, 1 << 20)]
    words = WordTokens(vocabulary_path())
    assert counts == [[len(words.encode(t)) // 4 for t in ODD]] * 3
