"""Collocations and whitening against plain versions; all texts and vectors are invented for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from ratewise.llm import collocations, whitening
from ratewise.sources.tables import read_table


def plain_collocations(rows, least=10, absorbed=50, top=2000):
    import re
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in (1, 2, 3):
                counts.update((lang, tuple(found[k:k + size])) for k in range(len(found) - size + 1))
    # The most frequent phrase of three words around each one of two.
    around = Counter()
    for (lang, phrase), n in counts.items():
        if len(phrase) == 3 and n >= least:
            for inner in (phrase[:2], phrase[1:]):
                around[lang, inner] = max(around[lang, inner], n)
    ranked = {}
    for (lang, phrase), a in counts.items():
        if len(phrase) < 2 or a < least or around[lang, phrase] and 100 * around[lang, phrase] >= absorbed * a:
            continue
        score, _, left, right = min((1000000 * a * a // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k,
                                     counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase)))
        ranked.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return sorted((lang, rank, p.decode(), -a, left, right, words[lang], -s) for lang, found in ranked.items()
                  for rank, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1))


@pytest.mark.parametrize("burst,limit", [(20_000, 1_500_000), (3, 40)])
def test_collocations_match_plain_counts(spark, monkeypatch, burst, limit):
    monkeypatch.setattr(collocations, "FOLD", 200)
    rng = random.Random(2)
    words = ["New", "york", "city", "a", "B", "é", "x\x1cy", "it's", "\xa0", "z"]
    rows = [(rng.choice(["en", "fr", None]), "".join(rng.choice(words[:1 + rng.randrange(10)]) + rng.choice([" "] * 8 + ["  ", "\t", ". ", ",", "\n", "\r"])
                                                    for _ in range(rng.randint(0, 60)))) for _ in range(150)]
    rows += [("en", "new york city " * 40), ("en", None), (None, ""), ("de", "a b")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, text string, phrase string, n int")
    got = collocations.collocations(docs, top=30, burst=burst, limit=limit)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, top=30)


def test_rare_phrases_of_frequent_pairs_are_not_sent(spark):
    # Made-up texts: both pairs of "a b c" are frequent, the whole phrase is not.
    docs = spark.createDataFrame([("en", text.encode()) for text in ["a b", "b c"] * 10 + ["a b c", "x y z"] + ["d e f"] * 10], "lang string, text binary")
    found = {r.phrase for r in collocations.phrase_runs(docs, 10, 20_000, 1_500_000).where("words > 1").collect()}
    assert found == {"a b", "b c", "d e", "e f", "d e f"}


def test_collocations_of_an_empty_table(spark, small_root):
    assert collocations.collocations(read_table(spark, small_root, "documents").limit(0)).count() == 0


def check_whitening(rows, good, width, wanted):
    x = np.array([np.floor(64 * np.float32(v).astype(float)) for _, v in good]) + 1_000_000
    n, sums = len(x), [int(s) for s in x.sum(axis=0)]
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    table = {}
    for r in rows:
        table.setdefault(r.component, []).append(r)
    assert sorted(table) == list(range(1, min(width, wanted) + 1))
    exact = sorted((k if k is not None else -1, sum((n * int(a) - s) ** 2 for a, s in zip(row, sums))) for (k, _), row in zip(good, x))
    for component, found in table.items():
        assert sorted((r.vec_id if r.vec_id is not None else -1, int(r.deviation)) for r in found) == exact
        expected = centred @ vectors[:, component - 1] / np.sqrt(values[component - 1])
        got = np.array([r.whitened for r in sorted(found, key=lambda r: (r.vec_id if r.vec_id is not None else -1, r.whitened))])
        order = sorted(range(n), key=lambda k: (good[k][0] if good[k][0] is not None else -1, k))
        assert min(np.abs(got - expected[order]).max(), np.abs(got + expected[order]).max()) < 1e-8
        assert all(r.n == n and abs(r.explained / (values[component - 1] / values.sum()) - 1) < 1e-9 and r.identity_error < 1e-9 for r in found)


def test_whitening_matches_a_full_decomposition(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 12)) @ np.diag(np.linspace(3, 0.5, 12)) + rng.normal(size=12)
    good = [(k, [float(np.float32(c)) for c in v]) for k, v in enumerate(vectors)]
    good.append((None, good[0][1][::-1]))
    bad = [(900, None), (901, [1.0] * 11 + [None]), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, [1.0])]
    table = spark.createDataFrame([(*r, 1) for r in good + bad], "vec_id long, embedding array<float>, component int")
    check_whitening(whitening.whitened(table, components=5).collect(), good, 12, 5)
    check_whitening(whitening.whitened(table).collect(), good, 12, 32)


def test_whitening_leaves_out_flat_directions(spark):
    rows = [(k, [float(k), 2.0 * k, 5.0, 5.0]) for k in range(20)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = whitening.whitened(table).collect()
    assert {r.component for r in got} == {1} and len(got) == 20 and abs(got[0].explained - 1) < 1e-9
    assert whitening.whitened(table.where("vec_id = 3")).count() == 0 == whitening.whitened(table.limit(0)).count()


def test_whitened_embeddings(spark, small_root):
    good = [(r.vec_id, r.embedding) for r in read_table(spark, small_root, "embeddings").collect()]
    check_whitening(whitening.whitened_embeddings(spark, small_root).collect(), good, 64, 32)
