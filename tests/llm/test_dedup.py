"""Exact and near duplicates, repeated passages and components against plain versions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.llm import exact_dedup, graph, near_dedup, passages
from ratewise.sources.tables import read_table
from tests.compare import rows_match

SCHEMA = "doc_id long, text string, kept string, component_id long"


def invented(rng, words):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(words))


def plain_components(links, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= (root[a], root[b]) != (low, low)
            root[a] = root[b] = low
    return root


def plain_near(rows, threshold):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    ids = sorted(sets)
    links = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1:]
             if sets[a] and sets[b] and 0.5 < len(sets[a]) / len(sets[b]) < 2
             and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])]
    root = plain_components(links, ids)
    return {i: (len(sets[i]), root[i], root[i] == i) for i in ids}


@pytest.mark.parametrize("sf", ["small_root", "odd_root"])
def test_exact_copies_match_sql(spark, request, sf):
    import duckdb
    root = request.getfixturevalue(sf)
    got = exact_dedup.document_copies(spark, root)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{root}/documents.parquet')")
    expected = con.execute(f"SELECT {', '.join(got.columns)} FROM ({exact_dedup.DOCUMENT_COPIES_SQL})").fetchall()
    assert rows_match([tuple(r) for r in got.collect()], expected, got.columns) is None


def test_exact_copies_of_odd_rows(spark):
    rows = [(1, "a", "x", 0), (2, None, "x", 0), (3, "", "x", 0), (4, "a", "x", 0), (4, "a", "x", 0), (None, "b", "x", 0),
            (None, "a", "x", 0), (5, "A", "x", 0)]
    for keep, a, empty in (("smallest", 1, 2), ("largest", 4, 3)):
        got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, SCHEMA), keep=keep, runs=8, fan_in=2).collect()
        assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in got) == sorted(
            [(1, a, 4), (2, empty, 2), (3, empty, 2), (4, a, 4), (4, a, 4), (0, 0, 1), (0, a, 4), (5, 5, 1)])
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_exact_dedup_runs_no_python(spark, small_root):
    plan = exact_dedup.document_copies(spark, small_root)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_near_copies_match_all_pairs(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        docs = read_table(spark, root, "documents")
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.document_near_copies(spark, root).collect()}
        assert got == plain_near([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], 85)


def test_near_copies_of_a_large_loose_group(spark, monkeypatch):
    """Copies with up to a third of their words changed: some linked, some not, in lists longer than a block."""
    monkeypatch.setattr(near_dedup, "BLOCK", 16)
    rng = random.Random(3)
    base = invented(rng, 150).split()
    rows = []
    for k in range(120):
        words = list(base)
        for _ in range(rng.choice([0, 1, 2, 3, 4, 6, 9])):
            words[rng.randrange(150)] = invented(rng, 1)
        rows.append((k, " ".join(words), "x", 7))
    rows += [(200, None, "x", 7), (201, "", "x", 7), (202, " \t\n", "x", 7), (203, "One two", "x", 7), (204, "one  TWO\n", "x", 7)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), threshold=0.85)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got.collect()}
    assert found == plain_near([r[:2] for r in rows], 85)
    assert found[204] == (1, 203, False) and found[201] == (0, 201, True)
    assert near_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pairs_grow_with_a_loose_group_not_with_its_square(spark, monkeypatch):
    """Copies between 60 and 100 percent alike; only pairs with a pivot go to the text comparison."""
    sent, plain = [], near_dedup.confirmed
    monkeypatch.setattr(near_dedup, "confirmed", lambda pairs, *rest: (sent.append(pairs.count()), plain(pairs, *rest))[1])
    rng = random.Random(9)
    base = invented(rng, 150).split()
    for size in (150, 600):
        rows = [(k, " ".join(invented(rng, 1) if rng.random() < k % 7 / 100 else w for w in base), "x", 7) for k in range(size)]
        found = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA))
        assert found.where("not kept").count() > size / 3
    assert sent[0] <= 150 * near_dedup.PIVOTS and sent[1] <= 600 * near_dedup.PIVOTS


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (300, 300), (5, 3)]
    got = {r.node: r.component for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == plain_components(links, {n for link in links for n in link})


def test_chunk_ends_depend_on_nearby_text_only():
    rng = np.random.default_rng(5)
    data = rng.integers(97, 123, 5000).astype(np.uint8)
    moved = np.concatenate([rng.integers(97, 123, 137).astype(np.uint8), data])
    old, new = set(passages.cuts(data)), {int(c) - 137 for c in passages.cuts(moved)}
    assert {c for c in old if c > 120} == {c for c in new if c > 120}
    sizes = np.diff([0, *sorted(old)])
    assert sizes[:-1].min() > 0 and 30 < sizes.mean() < 60
    hashes = passages.gear_hashes(data)
    plain = 0
    for byte in data[:100]:
        plain = (plain * 2 + int(passages.GEAR[byte])) % 2**32
    assert hashes[99] == plain


def test_passages_shared_by_documents_are_found(spark):
    rng = random.Random(8)
    shared = [invented(rng, 55) for _ in range(40)]
    rows = []
    for k, passage in enumerate(shared):
        for copy in range(3):
            rows.append((3 * k + copy, f"{invented(rng, 80)} {passage} {invented(rng, 60)}", "x", 0))
    clean = [(1000 + k, invented(rng, 150), "x", 0) for k in range(60)]
    odd = [(2000, None, "x", 0), (2001, "", "x", 0), (None, shared[0], "x", 0), (2002, "a b", "x", 0), (2003, "a b", "x", 0)]
    found = passages.repeated_passages(spark.createDataFrame(rows + clean + odd, SCHEMA)).collect()
    texts = {r[0]: r[1].encode() for r in rows}
    assert {r.doc_id for r in found} == {3 * k + c for k in range(40) for c in (1, 2)}
    for r in found:
        assert r.first_doc_id == r.doc_id // 3 * 3 and r.copies == 3
        assert texts[r.doc_id][r.start:r.end] in texts[r.first_doc_id]
    assert passages.repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    # A row that comes twice is one document, found in both rows.
    twice = passages.repeated_passages(spark.createDataFrame([rows[0], rows[1], rows[1]], SCHEMA)).collect()
    assert [r.doc_id for r in twice] == [1, 1] and twice[0][:4] == twice[1][:4]
