"""Near duplicates by an inverted join over MinHash signature coordinates.

Every document is posted under the values of its signature coordinates.  A pair
above the match threshold agrees on so many of them that it must meet among the
rarest few of each side, whatever these are, so only that prefix is joined.
Values that one document alone has are its rarest and need no list: a document
with enough of them has no partner and is skipped.  Pairs that meet then have
to agree on enough of all coordinates, and last on their full shingle sets.

A list with thousands of near copies is never expanded into all of its pairs.
First each member is compared with one pivot of the list.  What that links is
one component and needs no further comparison.  Where a list still holds
several components, tasks compare their members on the full sets and return
only the links that join two components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.llm.common import stored
from ratewise.llm.graph import components
from ratewise.llm.shingles import MinHasher, WordHashes, overlap, pair_overlaps, shingle_set
from ratewise.sources.tables import read_table

COORDINATES = 512
POSTED = 64
PIVOTS = 4
BLOCK, BLOCK_SHINGLES = 1024, 4_000_000


def signatures(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Per row: size and digest of its shingle set, the coordinates to post and one byte per coordinate."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, hasher = WordHashes(), MinHasher(COORDINATES)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), words, width)
                if len(shingles):
                    full = hasher.signature(shingles)
                    rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), full[:POSTED].view(np.int32),
                                 ((full * np.uint32(0x9E3779B1)) >> 24).astype(np.uint8).tobytes()))
                else:
                    rows.append((0, None, None, None))
            sizes, digests, values, marks = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(values, pa.list_(pa.int32())), pa.array(marks, pa.binary())],
                ["doc_id", "n_shingles", "set_digest", "coordinates", "marks"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_digest binary, coordinates array<int>, marks binary")


def least_matches(threshold: float, coordinates: int = COORDINATES) -> int:
    """How many of ``coordinates`` a pair at the threshold agrees on, less four standard deviations."""
    return math.floor(coordinates * threshold - 4 * math.sqrt(coordinates * threshold * (1 - threshold)))


def posting_lists(nodes: DataFrame, threshold: float) -> DataFrame:
    """``key, id`` of the lists in which all pairs above the match threshold meet.

    Sorted from the rarest value on, a pair that misses at most ``prefix - 1``
    coordinates has a common value within the first ``prefix`` of each side.
    """
    prefix = POSTED - least_matches(threshold, POSTED) + 1
    postings = (nodes.select("id", F.posexplode("coordinates"))
                .select("id", (F.shiftleft(F.col("pos").cast("long"), 32) + F.col("col")).alias("key")))
    common = stored(postings.groupBy("key").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1"), "common")
    rarest = F.sort_array(F.collect_list(F.struct("holders", "key")))
    first = (postings.join(common, "key").groupBy("id").agg(rarest.alias("lists"))
             # Values that are not in these lists belong to this document alone and come before them.
             .withColumn("room", prefix - POSTED + F.size("lists")).where("room > 0"))
    return first.select("id", F.explode(F.slice("lists", F.lit(1), F.col("room"))).alias("list")).select("list.key", "id")


def confirmed(pairs: DataFrame, texts: DataFrame, threshold: float, width: int) -> DataFrame:
    """Those pairs ``a, b`` whose full shingle sets are similar enough."""

    @F.arrow_udf("boolean")
    def similar(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        words, percent = WordHashes(), round(threshold * 100, 6)
        for pair in parts:
            # One text at a time leaves Arrow's buffers, so long texts are not all held twice.
            left, right = ((text.as_py() for text in side) for side in pair)
            yield pa.array([100 * common >= percent * union
                            for common, union in pair_overlaps(left, right, words, width)], pa.bool_())

    needed = stored(texts.join(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "left_semi"),
                    "texts")
    left, right = (needed.select(F.col("id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    return (pairs.join(right, "b").join(left, "a")
            .where(similar("text_a", "text_b")).select("a", "b"))


def agreeing(pairs: DataFrame, marks: DataFrame, threshold: float) -> DataFrame:
    """Those pairs that agree on enough signature coordinates."""
    least = least_matches(threshold)

    @F.pandas_udf("boolean")
    def enough(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, COORDINATES) for x in (left, right))
        return pd.Series((a == b).sum(axis=1) >= least)

    left, right = (marks.select(F.col("id").alias(k), F.col("marks").alias(f"marks_{k}")) for k in "ab")
    return pairs.join(left, "a").join(right, "b").where(enough("marks_a", "marks_b")).select("a", "b")


def set_column(texts: DataFrame, width: int) -> DataFrame:
    """``id, shingles``: each text's sorted shingle hashes as 64-bit numbers."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            sets = [shingle_set(text.as_py(), words, width).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])

    return texts.select("id", "text").mapInArrow(build, "id long, shingles binary")


def across_components(lists: DataFrame, threshold: float) -> DataFrame:
    """Links between different components that share a list, confirmed on full shingle sets.

    ``lists``: key, members, volume, id, component, keys, marks, shingles.  A
    long list is cut into blocks and each pair of blocks is one group, so no
    group holds more than two blocks.  A pair is compared in the list with the
    smallest key that both share, and only while its components are not linked
    yet, the most alike first.
    """
    least, percent = least_matches(threshold), round(threshold * 100, 6)
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK, F.col("volume") / BLOCK_SHINGLES))
    own = F.pmod(F.xxhash64("id"), blocks)
    dealt = (lists.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "own", "id", "component", "keys", "marks", "shingles"))

    def compare(table: pa.Table) -> pa.Table:
        key, low, high = (table.column(k)[0].as_py() for k in ("key", "low", "high"))
        ids, labels, own = (table.column(k).to_numpy() for k in ("id", "component", "own"))
        marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8).reshape(-1, COORDINATES)
        keys = [set(k) for k in table.column("keys").to_pylist()]
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        root, right, near = {int(c): int(c) for c in labels}, np.nonzero(own == high)[0], []

        def top(label: int) -> int:
            while root[label] != label:
                root[label] = label = root[root[label]]
            return label

        for a in np.nonzero(own == low)[0]:
            others = right[(labels[right] != labels[a]) & ((ids[right] > ids[a]) if low == high else True)]
            same = (marks[others] == marks[a]).sum(axis=1)
            near += [(-int(n), int(a), int(b)) for n, b in zip(same[same >= least], others[same >= least])]
        links = []
        for _, a, b in sorted(near):
            one, two = top(int(labels[a])), top(int(labels[b]))
            if one != two and min(keys[a] & keys[b]) == key:
                common = overlap(sets[a], sets[b])
                if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                    root[one] = two
                    links.append((int(ids[a]), int(ids[b])))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return dealt.groupBy("key", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = 0.8, width: int = 5) -> DataFrame:
    """One row per document with the group of near duplicates it belongs to.

    Two documents are linked where the Jaccard similarity of their sets of
    ``width``-word shingles reaches ``threshold``; a group is what such links
    connect.  Returns ``doc_id, n_shingles, component_id, kept``: the smallest
    id of the group, and whether the row is that document.  Null and empty
    texts are linked with nothing.  Ids are integers; rows that repeat an id
    share its row in the links and are all returned.  An empty table gives no
    rows; other columns are not read.

    Candidates come from signatures, so a pair right at the threshold is
    missed with a chance below one in ten thousand.
    """
    signed = stored(signatures(docs, id_col, text_col, width), "signatures")
    # Equal sets are one node: copies of one text never meet in a posting list.
    nodes = stored(signed.where("set_digest is not null and doc_id is not null").groupBy("set_digest")
                   .agg(F.min(F.struct("doc_id", "coordinates", "marks")).alias("first"))
                   .select("set_digest", F.col("first.doc_id").alias("id"), "first.coordinates", "first.marks"), "nodes")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    postings = stored(posting_lists(nodes, threshold), "postings")
    # Lists of the same documents draw from a few orders, so that one odd pivot does not speak for all of them.
    draw = F.struct(F.xxhash64("id", F.pmod("key", F.lit(PIVOTS))).alias("draw"), "id")
    pivots = stored(postings.groupBy("key").agg(F.min(draw)["id"].alias("pivot"), F.count(F.lit(1)).alias("members"))
                    .where("members > 1"), "pivots")
    shared = stored(postings.join(pivots, "key"), "shared")

    marks = nodes.select("id", "marks")
    stars = shared.where("id <> pivot").select(F.least("pivot", "id").alias("a"), F.greatest("pivot", "id").alias("b")).distinct()
    linked = stored(confirmed(stored(agreeing(stars, marks, threshold), "candidates"), texts, threshold, width), "linked")
    first = components(linked).withColumnRenamed("node", "id")

    # A list of two was settled by the first comparison.
    placed = stored(shared.where("members > 2").join(first, "id", "left")
                    .select("key", "members", "id", F.coalesce("component", "id").alias("component")), "placed")
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    rest = stored(placed.join(mixed.select("key"), "key"), "mixed")
    members = rest.groupBy("id").agg(F.collect_set("key").alias("keys")).join(marks, "id")
    sets = stored(set_column(texts.join(members.select("id"), "id", "left_semi").dropDuplicates(["id"]), width), "sets")
    volumes = (rest.join(sets.select("id", (F.octet_length("shingles") / 8).alias("size")), "id")
               .groupBy("key").agg(F.sum("size").alias("volume")))
    further = across_components(rest.join(volumes, "key").join(members, "id").join(sets, "id"), threshold)
    groups = components(linked.union(further)).withColumnRenamed("node", "id")

    labels = stored(nodes.join(groups, "id", "left")
                    .select("set_digest", F.coalesce("component", "id").alias("component_id")), "components")
    joined = signed.join(labels, "set_digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 of 100 five-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), threshold=0.85)
