"""Exact top-k search by inner product over vectors sorted by length."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ratewise.llm.common import stored
from ratewise.sources.tables import read_table

BLOCK = 4096
QUERY_BLOCK = 1024
# Tasks that share the work of one block of queries.
SPREAD = 64


def blocks_of(rows: DataFrame, width: int, size: int, order: list[Column]) -> DataFrame:
    """Rows packed as matrices of at most ``size`` vectors, taken in ``order``: block, top, ids, vectors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = np.empty(0, np.int64), np.empty((0, width), np.int64)

        def block(n: int) -> pa.RecordBatch:
            top = float(np.sqrt((vectors[:n].astype(float) ** 2).sum(axis=1).max()))
            return pa.RecordBatch.from_arrays([pa.array([top]), pa.array([ids[:n].tobytes()]),
                                               pa.array([vectors[:n].tobytes()])], ["top", "ids", "vectors"])

        for batch in batches:
            ids = np.concatenate([ids, batch.column(0).to_numpy()])
            vectors = np.concatenate([vectors, batch.column(1).flatten().to_numpy().reshape(-1, width)])
            while len(ids) >= size:
                yield block(size)
                ids, vectors = ids[size:], vectors[size:]
        if len(ids):
            yield block(len(ids))

    parts = max(1, math.ceil(rows.count() / (8 * size)))
    return stored(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).select("id", "vector")
                  .mapInArrow(pack, "top double, ids binary, vectors binary")
                  .withColumn("block", F.monotonically_increasing_id()), "blocks")


def rotation(rows: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all vectors, from sums of products that each task adds up on its own."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            part = batch.column(0).flatten().to_numpy().reshape(-1, width).astype(float)
            total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(range(width * width), pa.int32()), pa.array(total.ravel())],
                                         ["cell", "value"])

    cells = (rows.select("vector").mapInArrow(products, "cell int, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect())
    gram = np.array([c.value for c in cells]).reshape(width, width)
    return np.linalg.eigh(gram)[1][:, ::-1].copy()


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  turn: np.ndarray, k: int, step: int = 8) -> Iterator[tuple[int, int, int]]:
    """``query, id, score`` of vectors that may be among a query's best ``k``.

    ``least`` holds a score that each query's k-th best is known to reach.  The
    rotation puts most of a vector's length in front.  After each few
    coordinates the lengths of the rests bound what a product can still gain;
    vectors that cannot reach ``least`` are left out.  Scores of the others are
    computed in whole numbers.
    """
    turned, asked = vectors @ turn, queries @ turn
    rests = np.sqrt(np.maximum((turned[:, ::-1] ** 2).cumsum(axis=1)[:, ::-1], 0))
    asked_rests = np.sqrt(np.maximum((asked[:, ::-1] ** 2).cumsum(axis=1)[:, ::-1], 0))
    for query, own, bound, parts, rest in zip(queries, query_ids, least, asked, asked_rests):
        alive, sums = np.arange(len(ids)), np.zeros(len(ids))
        slack = 1e-9 * (1 + rest[0] * rests[:, 0].max())
        for start in range(0, len(parts), step):
            kept = sums + rests[alive, start] * rest[start] >= bound - slack
            alive, sums = alive[kept], sums[kept]
            if not len(alive):
                break
            sums = sums + turned[alive, start:start + step] @ parts[start:start + step]
        alive = alive[ids[alive] != own]
        scores = vectors[alive] @ query
        for n in np.lexsort((ids[alive], -scores))[:k]:
            yield int(own), int(ids[alive[n]]), int(scores[n])


def block_pairs(found: DataFrame, reaches: list[tuple[int, float]]) -> DataFrame:
    """Blocks of vectors with each ``query_block`` that they can serve.

    ``reaches`` holds the least length that a vector needs to be among the best
    of any query of a block.  A block of vectors, ``top`` long at most, serves
    those that need no more: the front of the list when it is in order.
    """
    ordered = sorted(reaches, key=lambda r: r[1])
    numbers = F.lit([number for number, _ in ordered]).cast("array<long>")
    needed = F.lit([reach for _, reach in ordered]).cast("array<double>")
    served = F.size(F.filter(needed, lambda reach: reach <= F.col("top")))
    return found.withColumn("query_block", F.explode(F.slice(numbers, F.lit(1), served)))


def top_products(vectors: DataFrame, queries: Column, k: int = 10, id_col: str = "vec_id",
                 vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``queries`` selects.

    Components become whole numbers, ``floor(scale * x)``, so scores are exact.
    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id and a
    row never finds itself.  Null vectors, those with null or non-finite
    components and those of another width than most take no part.  Rows that
    repeat an id are one candidate each, but not for each other.

    Vectors lie in blocks by falling length.  The longest give each query a
    first bound; blocks too short to reach it for any query of a block of
    queries are not sent there.
    """
    spark = vectors.sparkSession
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & F.coalesce(finite, F.lit(False)))
                  .select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("asked")), "vectors")
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    output = "query_id long, vec_id long, score long"
    if widths is None or not widths.width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = widths.width
    rows = rows.where(F.size("vector") == width)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    turn = rotation(rows, width)
    found = blocks_of(rows, width, BLOCK, [length.desc(), F.col("id")])
    asked = blocks_of(rows.where("asked"), width, QUERY_BLOCK, [F.col("id")])
    asked = asked.select(F.col("block").alias("query_block"), F.col("ids").alias("query_ids"),
                         F.col("vectors").alias("queries"))

    def matrix(value: bytes) -> np.ndarray:
        return np.frombuffer(value, np.int64).reshape(-1, width)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block, query_ids, queries, least in zip(*(c.to_pylist() for c in batch.columns)):
                query_ids = np.frombuffer(query_ids, np.int64)
                least = np.frombuffer(least, float) if least else np.full(len(query_ids), -np.inf)
                hits = list(best_of_block(matrix(queries), query_ids, least, matrix(block), np.frombuffer(ids, np.int64), turn, k))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*hits) if hits else ((),) * 3)],
                                                 ["query_id", "vec_id", "score"])

    longest = found.orderBy(F.desc("top"), "block").select("ids", "vectors").first()
    other, block = np.frombuffer(longest.ids, np.int64), matrix(longest.vectors)

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k-th best score of each query within the block of longest vectors."""
        for batch in batches:
            for number, query_ids, queries in zip(*(c.to_pylist() for c in batch.columns)):
                own = np.frombuffer(query_ids, np.int64)
                scores = (matrix(queries) @ block.T).astype(float)
                scores[own[:, None] == other] = -np.inf
                least = np.sort(scores, axis=1)[:, -k] if len(other) >= k else np.full(len(own), -np.inf)
                # A product is at most the product of both lengths; a query of length 0 takes vectors of any length.
                lengths = np.sqrt((matrix(queries).astype(float) ** 2).sum(axis=1))
                reach = np.divide(least, lengths, out=np.full(len(own), -np.inf), where=lengths > 0).min()
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([least.tobytes()]), pa.array([reach - 1e-9 * abs(reach)])],
                                                 ["query_block", "least", "reach"])

    first = stored(asked.select("query_block", "query_ids", "queries")
                   .mapInArrow(bounds, "query_block long, least binary, reach double"), "bounds")
    # One row for each block of queries; both sides of a pair are whole matrices.
    reaches = [(r.query_block, r.reach) for r in first.select("query_block", "reach").collect()]
    deals = min(SPREAD, found.count())
    # A few tasks for each core: many small blocks need not be a task each.
    parts = max(1, min(len(reaches) * deals, 4 * spark.sparkContext.defaultParallelism))
    pairs = (block_pairs(found, reaches)
             .withColumn("deal", F.pmod(F.xxhash64("block"), F.lit(deals))).repartition(parts, "query_block", "deal")
             .join(asked.join(first, "query_block").withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(deals - 1))))
                   .withColumn("deal", F.col("deal").cast("long")).repartition(parts, "query_block", "deal"),
                   ["query_block", "deal"]))
    hits = pairs.select("ids", "vectors", "query_ids", "queries", "least").mapInArrow(search, output)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best partners of every hundredth embedding among all embeddings."""
    return top_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
