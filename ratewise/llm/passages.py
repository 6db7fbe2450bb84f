"""Passages that repeat across documents, by content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ratewise.llm.common import stored
from ratewise.sources.tables import read_table

GEAR = np.random.default_rng(23).integers(0, 1 << 32, 256, np.uint32)
REACH = 20


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Gear hash at each byte: twice the last hash plus the byte's number, so 32 bytes count.

    Doubling the window five times gives the hashes of all positions at once.
    """
    hashes = GEAR[data]
    for width in (1, 2, 4, 8, 16):
        hashes[width:] = hashes[width:] + (hashes[:-width] << np.uint32(width))
    return hashes


def cuts(data: np.ndarray, reach: int = REACH) -> np.ndarray:
    """Chunk ends: positions whose hash exceeds all others within ``reach`` bytes.

    A chunk is thus longer than ``reach``, and text that is put in or taken out
    moves no end but those next to it.
    """
    if len(data) < 2 * reach + 1:
        return np.array([len(data)])
    hashes = gear_hashes(data)
    # The low bits follow the last few bytes only; mixing lets them decide no less.
    hashes = (hashes ^ hashes >> np.uint32(16)) * np.uint32(0x45D9F3B)
    padded = np.concatenate([np.zeros(reach, np.uint32), hashes, np.zeros(reach, np.uint32)])
    most, width = padded, 1
    while 2 * width <= 2 * reach + 1:
        most, width = np.maximum(most[:-width], most[width:]), 2 * width
    rest = 2 * reach + 1 - width
    most = np.maximum(most[:len(most) - rest], most[rest:]) if rest else most
    found = np.flatnonzero(hashes == most) + 1
    return np.append(found, len(data)) if not len(found) or found[-1] < len(data) else found


def chunk_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Chunks of every text: ``doc_id, row, start, size, digest``; positions count bytes of UTF-8, ``row`` numbers the texts."""

    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, row, text in zip(*batch.columns):
                data = (text.as_py() or "").encode("utf-8", "replace")
                if not data or not doc.is_valid:
                    continue
                ends = cuts(np.frombuffer(data, np.uint8)).tolist()
                starts = [0, *ends[:-1]]
                digests = np.array([xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts, ends)], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), k.as_py(), np.int64)) for k in (doc, row)] + [pa.array(starts, pa.int32()),
                     pa.array(np.diff([0, *ends]), pa.int32()), pa.array(digests.view(np.int64))],
                    ["doc_id", "row", "start", "size", "digest"])

    return docs.select(F.col(id_col).cast("long"), F.monotonically_increasing_id(), text_col).mapInArrow(
        chunk, "doc_id long, row long, start int, size int, digest long")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      least_bytes: int = 120) -> DataFrame:
    """Passages of a document that an earlier document holds too.

    Returns ``doc_id, start, end, first_doc_id, copies``: the passage in bytes
    of UTF-8, the earlier document that most of its chunks are known from, and
    in how many places the most frequent of these stands.  Single chunks, such
    as the last words of a text, may come from elsewhere.  Removing these spans
    leaves each passage in one document.  A passage is a run of repeated chunks of
    at least ``least_bytes``; up to a chunk at either end of the shared text is
    not part of it, so a shared text should be some 80 bytes longer to be found;
    about one in a hundred of that length is still missed.  A document that repeats itself alone is left as it is.  Null and
    empty texts and rows without an id give nothing; rows that repeat an id
    count as one document, whose passages are listed row by row.
    """
    chunks = stored(chunk_digests(docs, id_col, text_col), "chunks")
    # One row a document and chunk; only chunks of several documents go on.
    known = stored(chunks.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last"),
                                                F.count(F.lit(1)).alias("copies"))
                   .where("first_doc_id < last").drop("last"), "known")
    later = chunks.join(known, "digest").where("doc_id <> first_doc_id").withColumn("end", F.col("start") + F.col("size"))
    order = Window.partitionBy("doc_id", "row").orderBy("start")
    runs = (later.withColumn("new", (F.lag("end").over(order).eqNullSafe(F.col("start"))).cast("int"))
            .withColumn("run", F.sum(1 - F.col("new")).over(order)))
    origins = runs.groupBy("doc_id", "row", "run", "first_doc_id").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("size").alias("size"), F.max("copies").alias("copies"))
    return (origins.groupBy("doc_id", "row", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.max_by(F.struct("first_doc_id", "copies"), F.struct("size", -F.col("first_doc_id"))).alias("origin"))
            .where(F.col("end") - F.col("start") >= least_bytes).select("doc_id", "start", "end", "origin.*"))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that documents share with earlier ones."""
    return repeated_passages(read_table(spark, root, "documents"))
