"""Archives, mixing, search and the pipeline; all rows here are invented for the tests."""

import collections
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ratewise.llm import mixing, topk, warc
from ratewise.session import scratch_path
from ratewise.sources.tables import read_table


def test_runs_merge_in_order():
    rng = random.Random(1)
    for count in (0, 1, 2, 3, 5, 8, 13):
        runs = [sorted(((rng.choice("abc"), str(rng.randint(0, 4)), rng.randint(0, 9)) for _ in range(rng.randint(0, 9))))
                for _ in range(count)]
        assert list(warc.merge_runs(runs)) == sorted(row for run in runs for row in run)


def test_archives_give_the_pages_back(spark):
    import base64
    import hashlib
    texts = ["<p>a</p>", None, "", "WARC/1.0\r\n\r\nx", "ü\r\n\r\n", "<p>a</p>", "<p>a</p>", "z" * 300_000]
    pages = [(k, f"http://www.b{k % 2}.example/Page?q={k}", t, "x") for k, t in enumerate(texts)]
    pages += [(50, None, "null address", "x"), (51, "http://[broken\r\nHost: x", "bad address", "x")]
    path = scratch_path(spark, "archive-test")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, digest string"), path)
    got = warc.read_captures(spark, path).collect()
    assert [warc.order(tuple(r)) for r in got] == sorted(warc.order(tuple(r)) for r in got)
    last = {}
    for k, _, text, _ in pages:
        last[text or ""] = k
    expected = {}
    for k, _, text, _ in pages:
        payload = (text or "").encode()
        keeper = last[text or ""]
        expected[k] = (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                       "response" if keeper == k else "revisit", None if keeper == k else keeper)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == expected
    assert {r.url_key for r in got if r.page_id == 1} == {"example,b1)/page?q=1"}


def test_archives_of_pages_that_repeat_ids(spark):
    pages = spark.createDataFrame([(5, "u", "A"), (9, "u", "A"), (5, "u", "B"), (9, "u", "A"), (None, "u", "A")], "page_id long, url string, html string")
    path = scratch_path(spark, "archive-test")
    warc.write_archives(pages, path)
    got = collections.Counter((r.page_id, r.payload_digest[:4], r.record_type, r.refers_to) for r in warc.read_captures(spark, path).collect())
    assert len({digest for _, digest, _, _ in got}) == 2
    kinds = collections.Counter((k, t, o) for (k, _, t, o), n in got.items() for _ in range(n))
    assert kinds == {(5, "revisit", 9): 1, (9, "response", None): 2, (5, "response", None): 1, (None, "response", None): 1}


def test_archives_of_an_empty_table(spark, small_root):
    path = scratch_path(spark, "archive-test")
    warc.write_archives(read_table(spark, small_root, "pages").limit(0), path)
    assert warc.read_captures(spark, path).count() == 0


def test_fair_schedule_stays_within_one_block_of_the_weights():
    rng = random.Random(3)
    for _ in range(20):
        weights = [rng.random() ** 3 + 1e-3 for _ in range(rng.randint(1, 40))]
        blocks = [rng.randint(1, 1 + int(3000 * w)) for w in weights]
        served = [0] * len(weights)
        for now, (source, block) in enumerate(mixing.fair_turns(weights, blocks), 1):
            assert block == served[source]
            served[source] += 1
            assert all(abs(n - now * w / sum(weights)) < 1 + 1e-6 for n, w in zip(served, weights))
        assert all(n >= b for n, b in zip(served, blocks))


def test_long_mixture_keeps_to_its_weights(spark):
    docs = spark.range(60_001).selectExpr("id AS doc_id", "if(id = 0, 'tiny', 'large') AS source",
                                          "repeat('w', if(id = 0, 30, 100)) AS text")
    counts = {r.source: r["count"] for r in mixing.mix_sources(docs, block_chars=100).groupBy("source").count().collect()}
    assert counts["large"] == 60_000
    assert abs(counts["tiny"] - 6_000_000 * (30 / 6_000_000) ** 0.9 / 30) <= 1


def test_every_source_has_its_own_weight(spark):
    docs = spark.range(1100).selectExpr("id AS doc_id", "concat('s', id) AS source", "repeat('w', if(id = 0, 10, 20)) AS text")
    got = mixing.mix_sources(docs, {f"s{k}": 50.0 if k == 0 else 1.0 for k in range(1100)})
    counts = {r.source: r["count"] for r in got.groupBy("source").count().collect()}
    assert len(counts) == 1100 and abs(counts["s0"] - 100) <= 1 and counts["s1"] == 1
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, {"s0": 1.0, "s1": 0.0})


def test_mixture_holds_every_document_and_its_weights(spark):
    rng = random.Random(5)
    rows = [(k, rng.choice(["a"] * 6 + ["b"] * 3 + [None]), "w" * rng.randint(0, 900), 3) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, slot int")
    got = mixing.mix_sources(docs, {"a": 0.5, "b": 0.5}, block_chars=2000).collect()
    assert {r.doc_id for r in got} == set(range(3000))
    assert max(collections.Counter((r.doc_id, r.epoch) for r in got).values()) == 1
    volume = collections.Counter()
    for r in got:
        volume[r.source] += max(1, len(rows[r.doc_id][2]))
    assert abs(volume["a"] / volume["b"] - 1) < 0.05
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_search_matches_all_products(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(700, 8)) * rng.exponential(size=(700, 1))).round(2)
    rows = [(k, [float(x) for x in v], "x") for k, v in enumerate(vectors)]
    rows += [(900, rows[3][1], "x"), (901, rows[3][1], "x"), (902, None, "x"), (1000, [1.0] * 7 + [None], "x"),
             (903, [float("nan")] * 8, "x"), (904, [float("inf")] * 8, "x"), (905, [1.0], "x"), (None, [1.0] * 8, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    good = [(k, np.floor(np.float32(v).astype(float) * 1024).astype(int)) for k, v, _ in rows[:702]]
    expected = []
    for k, v in good:
        if k % 10 == 0:
            best = sorted((-int(v @ w), n) for n, w in good if n != k)[:10]
            expected += [(k, rank, n, -s) for rank, (s, n) in enumerate(best, 1)]
    for block in (64, 4096):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(topk, "BLOCK", block)
            patch.setattr(topk, "QUERY_BLOCK", 32)
            assert sorted(tuple(r) for r in topk.top_products(table, F.col("vec_id") % 10 == 0).collect()) == sorted(expected)
    few = topk.top_products(table.where("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert sorted(r.rank for r in few) == [1, 2, 3]
    assert topk.top_products(table.limit(0), F.lit(True)).count() == 0


def test_short_vectors_are_not_sent_to_queries(spark, monkeypatch):
    found = spark.createDataFrame([(1, 10.0), (2, 4.0), (3, 0.0)], "block long, top double")
    pairs = topk.block_pairs(found, [(7, 4.0), (8, 20.0), (9, float("-inf"))])
    assert {(r.block, r.query_block) for r in pairs.collect()} == {(1, 7), (1, 9), (2, 7), (2, 9), (3, 9)}
    assert topk.block_pairs(found, []).isEmpty()

    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1000, 4)) * np.where(np.arange(1000) < 200, 5, 0.01)[:, None]
    table = spark.createDataFrame([(k, [float(x) for x in v]) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    searched, plain = [], topk.block_pairs

    def counted(found, reaches):
        searched.append((plain(found, reaches).count(), found.count() * len(reaches)))
        return plain(found, reaches)

    monkeypatch.setattr(topk, "BLOCK", 100)
    monkeypatch.setattr(topk, "block_pairs", counted)
    whole = np.floor(vectors * 1024).astype(int)
    expected = {(q, int(n)) for q in range(0, 1000, 50) for n in np.lexsort((np.arange(1000), -np.where(np.arange(1000) == q, -10**12, whole @ whole[q])))[:10]}
    assert {(r.query_id, r.vec_id) for r in topk.top_products(table, F.col("vec_id") % 50 == 0).collect()} == expected
    # Only blocks with some of the 200 long vectors are searched.
    assert searched[0][0] <= 4 < 10 <= searched[0][1]


def test_stages_keep_clean_documents(spark, small_root):
    docs = read_table(spark, small_root, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:3]:
        before = docs
        docs = spark.createDataFrame(stage(spark, docs, small_root).collect(), docs.schema)
        assert docs.columns == columns and docs.count() > 0.7 * before.count(), name
        assert docs.exceptAll(before).count() == 0
    assert docs.count() == docs.select("text").distinct().count()
    mixed = corpus_pipeline.mix(spark, docs, small_root)
    assert mixed.columns == columns and mixed.select("doc_id").distinct().count() == docs.count()
    assert corpus_pipeline.pack(spark, mixed, small_root).select("doc_id").distinct().count() == docs.count()


def test_stages_tell_rows_apart_by_more_than_their_id(spark, small_root):
    one, two, three, four = (" ".join(f"{w}{k}" for k in range(30)) for w in "abcd")
    rows = [(None, one), (None, one), (1, one), (2, two), (2, two), (2, three), (1, three), (None, four)]
    docs = spark.createDataFrame([(k, "x", text) for k, text in rows], "doc_id long, source string, text string")
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        kept = stage(spark, docs, small_root).collect()
        assert sorted(r.text for r in kept) == [one, two, three, four], stage
    assert {(r.doc_id, r.text) for r in corpus_pipeline.drop_copies(spark, docs, small_root).collect()} == {
        (1, one), (2, two), (1, three), (None, four)}
    mixed = corpus_pipeline.mix(spark, docs, small_root).collect()
    assert collections.Counter((r.doc_id, r.text) for r in mixed) == collections.Counter(rows)


def test_stages_take_columns_of_any_name(spark, small_root):
    names = ["file_path", "file", "row_key", "mixture_slot", "slot", "document", "path", "at", "text_a", "kept", "group", "part"]
    rows = [(k, "ab"[k % 2], " ".join(f"w{k // 2 * 2}x{n}" for n in range(20)), *range(len(names))) for k in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, " + ", ".join(f"{n} int" for n in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_root)
        assert kept.columns == docs.columns and kept.count() >= (4 if "dedup" in name else 8), name
    assert corpus_pipeline.pack(spark, docs, small_root).select("doc_id").distinct().count() == 8


def test_mixed_documents_come_in_the_order_of_the_mixture(spark, small_root):
    docs = spark.range(60).selectExpr("id AS doc_id", "if(id < 40, 'a', 'b') AS source", "repeat('w', 8192) AS text")
    order = [r.source for r in corpus_pipeline.mix(spark, docs, small_root).collect()]
    share = 40 ** 0.9 / (40 ** 0.9 + 20 ** 0.9)
    assert order.count("a") == 40 and order.count("b") >= 20
    assert all(abs(order[:n].count("a") - n * share) < 1 for n in range(1, len(order) + 1))


def test_pipeline_of_odd_rows(spark, odd_root):
    packed = corpus_pipeline.run(spark, odd_root)
    assert packed.count() > 0 and packed.where("length <= 0 or length > 2048").count() == 0
