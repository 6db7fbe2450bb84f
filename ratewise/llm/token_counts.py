"""Token counts of documents in flat token files, found by their separators alone."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ratewise.llm.common import stored
from ratewise.llm.tokens import WordTokens, vocabulary_path
from ratewise.session import scratch_path
from ratewise.sources.tables import read_table

SEPARATOR = 0
BLOCK_TOKENS = 1 << 20


def write_token_files(docs: DataFrame, path: str, vocabulary: str, text_col: str = "text") -> None:
    """Write flat files of little-endian 16-bit numbers: token ids plus one, and 0 behind each document.

    File ``part-N`` holds the documents of partition N of ``docs`` in their
    order.  Null and empty texts leave nothing but their separator.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(vocabulary)
        for batch in batches:
            for start in range(0, len(batch), 512):
                texts = batch.column(0).slice(start, 512)
                yield pa.RecordBatch.from_arrays([pa.array(
                    # The writer's line end is the second byte of the separator.
                    [(np.frombuffer(words.encode(t.as_py()), "<u4") + 1).astype("<u2").tobytes() + b"\0" for t in texts],
                    pa.binary())], ["tokens"])

    (docs.select(text_col).mapInArrow(encode, "tokens binary").select(F.col("tokens").cast("string"))
     .write.option("lineSep", "\0").text(path))


def count_tokens(spark: SparkSession, path: str, separator: int = SEPARATOR,
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``part, place, start, n_tokens`` of every document in the flat token files under ``path``.

    Files are searched block by block.  A block knows the documents that end in
    it and where its last separator stands; running over the blocks of a file
    in order gives each block's first document its number and its true start.
    Tokens behind a file's last separator are a document of their own.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                tokens = np.frombuffer(content.as_buffer(), "<u2")
                for block, start in enumerate(range(0, len(tokens), block_tokens)):
                    part = tokens[start:start + block_tokens]
                    ends = np.flatnonzero(part == separator) + start
                    if start + len(part) == len(tokens) and part[-1] != separator:
                        ends = np.append(ends, len(tokens))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file.as_py()]), pa.array([block], pa.int64()), pa.array([ends], pa.list_(pa.int64()))],
                        ["file", "block", "ends"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    blocks = stored(files.mapInArrow(search, "file string, block long, ends array<long>"), "blocks")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Only a count and a position per block take part in the running sums.
    heads = (blocks.select("file", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
             .select("file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
                     (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("open")))
    starts = F.concat(F.array("open"), F.transform("ends", lambda x: x + 1))
    return (blocks.join(heads, ["file", "block"]).select(
                F.regexp_extract("file", r"part-(\d+)", 1).cast("long").alias("part"), "earlier",
                F.posexplode(F.arrays_zip(F.slice(starts, F.lit(1), F.size("ends")).alias("start"), F.col("ends").alias("end"))))
            .select("part", (F.col("earlier") + F.col("pos")).alias("place"), F.col("col.start").alias("start"),
                    (F.col("col.end") - F.col("col.start")).alias("n_tokens")))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokenize all documents into flat files and count each document's tokens from the files."""
    docs, path = read_table(spark, root, "documents"), scratch_path(spark, "tokens")
    write_token_files(docs, path, vocabulary_path())
    # A stored table is split into the same partitions each time, whatever columns are read.
    place = F.monotonically_increasing_id()
    ids = docs.select("doc_id", F.shiftright(place, 33).alias("part"), place.bitwiseAND((1 << 33) - 1).alias("place"))
    return count_tokens(spark, path).join(stored(ids, "places"), ["part", "place"]).select(
        "doc_id", "n_tokens", "part", "place", "start")
