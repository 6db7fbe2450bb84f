"""Packing documents into training sequences: first-fit decreasing over a tournament tree."""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.llm.common import text_or_empty
from ratewise.llm.tokens import WordTokens, vocabulary_path
from ratewise.sources.tables import read_table

END_OF_TEXT = 1
GROUP_CHARS = 8_000_000


def first_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Bin and offset of each length, taken in the order given, in the first bin with room.

    The leaves of the tree are the free room of the bins and each inner node
    holds the larger of its two children, so the leftmost bin with enough room
    is found by walking down once.
    """
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    places = []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        places.append((node - leaves, capacity - room[node]))
        room[node] -= length
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return places


def binary_parts(length: int) -> list[int]:
    """Powers of two that add up to ``length``, largest first."""
    return [1 << k for k in range(length.bit_length() - 1, -1, -1) if length >> k & 1]


def pack_group(tokens: list[np.ndarray], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``document, start, length, sequence, offset`` of one group.

    Whole sequences are cut from the front of long documents.  The rests are
    packed first-fit decreasing.  The emptiest sequences, as many as it takes,
    are taken apart again and their documents cut to fill the room left in the
    others, unless that is under a hundredth of a sequence; what then remains is
    cut into sequences whose length is a power of two.
    """
    pieces, rests, sequence = [], [], 0
    for k, ids in enumerate(tokens):
        full = len(ids) // capacity
        for n in range(full):
            pieces.append((k, n * capacity, capacity, sequence, 0))
            sequence += 1
        if len(ids) % capacity:
            rests.append((k, full * capacity, len(ids) % capacity))
    rests.sort(key=lambda r: -r[2])
    places = first_fit([r[2] for r in rests], capacity)
    used = [0] * (max((b for b, _ in places), default=-1) + 1)
    for (_, _, length), (b, _) in zip(rests, places):
        used[b] += length
    wide = [u if 100 * (capacity - u) > capacity else capacity for u in used]
    gap, taken, apart = len(used) * capacity - sum(wide), 0, set()
    for b in sorted(range(len(used)), key=used.__getitem__):
        if taken >= gap:
            break
        apart.add(b)
        taken, gap = taken + used[b], gap - capacity + wide[b]
    loose = [r for r, (b, _) in zip(rests, places) if b in apart]
    pieces += [(*r, sequence + b, at) for r, (b, at) in zip(rests, places) if b not in apart]
    # Widest gaps first, so that documents are cut into few pieces.
    holes = sorted(((sequence + b, u, capacity - u) for b, u in enumerate(used) if b not in apart and 100 * (capacity - u) > capacity),
                   key=lambda h: -h[2])
    sequence += len(used)
    left = sum(r[2] for r in loose) - sum(h[2] for h in holes)
    for length in binary_parts(max(left, 0) % capacity) + [capacity] * (max(left, 0) // capacity):
        holes.append((sequence, 0, length))
        sequence += 1
    hole = 0
    for k, start, length in loose:
        while length:
            target, at, room = holes[hole]
            taken = min(room, length)
            pieces.append((k, start, taken, target, at))
            start, length = start + taken, length - taken
            holes[hole] = (target, at + taken, room - taken)
            hole += room == taken
    return pieces


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = END_OF_TEXT, group_chars: int = GROUP_CHARS) -> DataFrame:
    """Pieces of documents laid out in sequences of at most ``capacity`` tokens.

    Each partition of ``docs`` is dealt into random groups of about
    ``group_chars`` characters, and each group is packed on its own, so
    documents in a given order stay near their place in it.  Returns ``doc_id, start,
    length, ids, doc_tokens, sequence_id, offset``; ``ids`` holds the piece's
    token ids as little-endian unsigned 32-bit numbers, the end-of-text id
    behind each document included.  A null or empty text is that id alone.
    Rows that repeat an id are packed each for itself.  An empty table gives no
    rows; other columns are not read.
    """
    part, chars = F.spark_partition_id(), F.length(text_or_empty(text_col)) + 1
    volumes = {r.part: r.chars for r in docs.groupBy(part.alias("part")).agg(F.sum(chars).alias("chars")).collect()}
    # One number per partition; a text longer than a group is a group's worth of its own.
    groups = [math.ceil(volumes.get(k, 1) / group_chars) for k in range(max(volumes, default=0) + 1)]
    first = F.get(F.lit(list(accumulate(groups, initial=0))), part)

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        encode, end = known_tokens(vocabulary).encode, end_id.to_bytes(4, "little")
        tokens = [np.frombuffer(encode(text.as_py()) + end, "<u4") for text in table.column("text")]
        pieces = pack_group(tokens, capacity)
        document, start, length, sequence, offset = np.array(pieces, np.int64).reshape(-1, 5).T
        return pa.table({
            "doc_id": table.column("doc_id").take(pa.array(document)), "start": start, "length": length,
            "ids": pa.array([tokens[k][s:s + n].tobytes() for k, s, n, _, _ in pieces], pa.binary()),
            "doc_tokens": np.array([len(t) for t in tokens], np.int64)[document],
            "sequence_id": sequence + (table.column("group")[0].as_py() << 32), "offset": offset})

    text = text_or_empty(text_col)
    draw = F.xxhash64(F.col(id_col), F.monotonically_increasing_id())
    return (docs.select((first + F.pmod(draw, F.get(F.lit(groups), part))).cast("long").alias("group"),
                        F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
            .groupBy("group").applyInArrow(
                pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"))


KNOWN: dict[str, WordTokens] = {}


def known_tokens(vocabulary: str) -> WordTokens:
    """The worker's tokenizer, kept from one group to the next."""
    if vocabulary not in KNOWN:
        KNOWN[vocabulary] = WordTokens(vocabulary)
    return KNOWN[vocabulary]


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Layout of all documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(read_table(spark, root, "documents"), vocabulary_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
