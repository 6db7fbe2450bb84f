"""Whole tables through the corpus queries, against plain versions."""

import base64
import hashlib
import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ratewise.llm import collocations, mixing, packing, passages, topk, warc
from ratewise.llm.tokens import vocabulary_path
from ratewise.sources.tables import read_table
from tests.llm.test_mining import plain_collocations


@pytest.fixture(params=["small_root", "odd_root"])
def root(request):
    return request.getfixturevalue(request.param)


def test_every_page_is_archived_and_indexed(spark, root):
    pages = [(r.page_id, (r.html or "").encode()) for r in read_table(spark, root, "pages").collect()]
    origin = {}
    for page, payload in pages:
        origin[payload] = max(page, origin.get(payload, page))
    expected = Counter((page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                        "response" if page == origin[payload] else "revisit", None if page == origin[payload] else origin[payload])
                       for page, payload in pages)
    assert Counter(tuple(r)[:5] for r in warc.page_captures(spark, root).collect()) == expected


def test_sources_stay_within_one_block_of_their_shares(spark, small_root):
    volumes, count = Counter(), 0
    for r in read_table(spark, small_root, "documents").collect():
        volumes[r.source] += max(1, len(r.text or ""))
        count += 1
    got = mixing.mixed_documents(spark, small_root).collect()
    assert len({r.doc_id for r in got if r.epoch == 0}) == count
    # A source's blocks have equal volume; its share of the slots is its weight over that volume.
    blocks = {s: -(-v // mixing.BLOCK_CHARS) for s, v in volumes.items()}
    rates = {s: v ** 0.9 * blocks[s] / v for s, v in volumes.items()}
    served, slots = Counter(), {r.slot: r.source for r in got}
    for slot in range(max(slots) + 1):
        # A block without the start of a document has no row; its slot can't be told from here.
        if slot in slots:
            served[slots[slot]] += 1
    missing = max(slots) + 1 - len(slots)
    for source in volumes:
        assert abs(served[source] - len(range(max(slots) + 1)) * rates[source] / sum(rates.values())) < 1 + missing


def test_packed_pieces_hold_every_token_once(spark, root):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    texts = Counter((r.doc_id, r.text or "") for r in read_table(spark, root, "documents").collect())
    tokens = defaultdict(list)
    for doc, text in texts.elements():
        tokens[doc].append(np.array(tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4"))
    rows = packing.packed_documents(spark, root).collect()
    covered = Counter()
    for r in rows:
        assert any(r.doc_tokens == len(t) and zlib.crc32(t[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for t in tokens[r.doc_id])
        covered[r.doc_id] += r.length
    assert covered == {doc: sum(map(len, found)) for doc, found in tokens.items()}
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        ends = list(itertools.accumulate(length for _, length in pieces))
        assert [offset for offset, _ in pieces] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) <= 1.03 * sum(covered.values()) / 2048 + 1


def test_best_partners_among_all_embeddings(spark, root):
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, root, "embeddings").collect()]
    rows = [(k, v) for k, v in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    ids = np.array([k for k, _ in rows])
    whole = np.floor(np.array([v for _, v in rows], float) * 1024).astype(np.int64)
    expected = []
    for q in np.flatnonzero(ids % 100 == 0):
        scores = whole @ whole[q]
        best = [k for k in np.lexsort((ids, -scores)) if k != q][:10]
        expected += [(ids[q], rank, ids[k], scores[k]) for rank, k in enumerate(best, 1)]
    assert sorted(tuple(r) for r in topk.nearest_embeddings(spark, root).collect()) == sorted(expected)


def test_long_shared_passages_are_reported(spark, small_root):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, small_root, "documents").collect()}
    first, shared = {}, defaultdict(set)
    for doc in sorted(texts):
        words = texts[doc].split(" ")
        for k in range(len(words) - 54):
            earlier = first.setdefault(" ".join(words[k:k + 55]), doc)
            if earlier != doc:
                shared[doc].add(earlier)
    found = passages.document_passages(spark, small_root).collect()
    assert shared and len(shared.keys() & {r.doc_id for r in found}) >= 0.97 * len(shared)
    for r in found:
        assert r.first_doc_id < r.doc_id and r.end - r.start >= 120
        # Some of the passage stands in the document named.
        passage, earlier = texts[r.doc_id].encode()[r.start:r.end], texts[r.first_doc_id].encode()
        assert any(passage[k:k + 16] in earlier for k in range(0, len(passage), 8))


def test_collocations_of_all_documents(spark, small_root):
    rows = [(r.lang, r.text) for r in read_table(spark, small_root, "documents").collect()]
    assert sorted(map(tuple, collocations.document_collocations(spark, small_root).collect())) == plain_collocations(rows)
