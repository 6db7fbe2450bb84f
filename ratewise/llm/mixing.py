"""Mixing sources to target weights with proportionate fair scheduling.

Each source's documents form blocks of equal volume.  A source gets slots in
proportion to its weight over the volume of its blocks, so one with little text
comes up no more often than its weight says.  Block k of a source with share w
of the slots may be served from slot floor(k / w) on and must be served by slot
ceil((k + 1) / w).  Serving the earliest deadline among the released blocks
keeps every source within one block of its share at every moment, however long
the mixture is.

Each slot depends on the one before, so a single task deals them out.  It holds
one entry per source and makes one row per block; documents never pass through it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ratewise.llm.common import stored
from ratewise.sources.tables import read_table

BUCKETS = 1024
BLOCK_CHARS = 8192
SERVED_ROWS = 65536


def fair_turns(weights: list[float], blocks: list[int]) -> Iterator[tuple[int, int]]:
    """Source and block served in each slot, until every source has had its first ``blocks``.

    Weights become whole numbers of 62 bits, so that no rounding adds up on the way.
    """
    largest = max(weights, default=1)
    parts = [max(1, int(w / largest * (1 << 62))) for w in weights]
    whole, unfinished = sum(parts), len(parts)
    waiting = [(0, -(-whole // part), k, 0) for k, part in enumerate(parts)]
    heapq.heapify(waiting)
    released: list[tuple[int, int, int]] = []
    now = 0
    while unfinished:
        while waiting and waiting[0][0] <= now:
            _, deadline, source, block = heapq.heappop(waiting)
            heapq.heappush(released, (deadline, source, block))
        _, source, block = heapq.heappop(released)
        yield source, block
        now += 1
        block += 1
        unfinished -= block == blocks[source]
        heapq.heappush(waiting, (block * whole // parts[source], -(-(block + 1) * whole // parts[source]), source, block))


def served_slots(shares: DataFrame) -> DataFrame:
    """Per served block: ``place, turn, slot``, from ``place, name, blocks, rate``."""

    def serve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, blocks, rates = [], [], []
        for batch in batches:
            for column, values in zip(batch.columns, (places, blocks, rates)):
                values += column.to_pylist()
        turns, slot = fair_turns(rates, blocks), 0
        while served := list(islice(turns, SERVED_ROWS)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([places[k] for k, _ in served], pa.int64()), pa.array([turn for _, turn in served], pa.int64()),
                 pa.array(range(slot, slot + len(served)), pa.int64())], ["place", "turn", "slot"])
            slot += len(served)

    return (shares.coalesce(1).sortWithinPartitions("name", "place").select("place", "blocks", "rate")
            .mapInArrow(serve, "place long, turn long, slot long"))


def source_places(volumes: DataFrame, weights: dict[str | None, float] | None, power: float) -> DataFrame:
    """Per source: ``source, chars, place, weight``; sources that ``weights`` leaves out share place -1."""
    place = F.monotonically_increasing_id()
    if weights is None:
        return volumes.select("source", "chars", place.alias("place"), F.pow("chars", F.lit(power)).alias("weight"))
    if not all(0 < w < float("inf") for w in weights.values()):
        raise ValueError("weights must be positive and finite: a source without a share would never be served")
    given = volumes.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "known string, given double")
    known = stored(volumes.join(given, F.col("source").eqNullSafe(F.col("known")), "left").drop("known"), "weighted")
    # The sources named keep their joint share of the text and divide it by their weights.
    named = known.where("given is not null").agg(F.sum("chars").alias("chars"), F.sum("given").alias("given")).first()
    scale = named.chars / named.given if named.given else 1.0
    return known.select("source", "chars", F.when(F.col("given").isNull(), F.lit(-1)).otherwise(place).alias("place"),
                        F.coalesce(F.col("given") * scale, F.col("chars")).alias("weight"))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, power: float = 0.9,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                block_chars: int = BLOCK_CHARS, seed: int = 11) -> DataFrame:
    """Order in which documents enter the mixture: ``doc_id, source, epoch, block, slot``.

    ``weights`` gives the target share of each source's text volume; by default
    a source's share is its own volume to the ``power``, which lifts small
    sources.  Sources that ``weights`` leaves out share one more place at their
    joint volume, so every document takes part.  The mixture ends when the last
    source has been through once.  Until then sources above their natural share
    start again: their documents come up in several epochs, and none is left
    out.

    A null source is a source of its own.  Null and empty texts count one
    character.  Rows that repeat id and text are rows of their own.  Within a
    source the order is random but fixed by ``seed``.  An empty table gives no rows.
    """
    sized = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                               F.greatest(F.length(text_col), F.lit(1)).cast("long").alias("chars"),
                               F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw"))
                   .withColumn("bucket", F.pmod(F.shiftright("draw", 20), F.lit(BUCKETS))), "sized")
    volumes = sized.groupBy("source").agg(F.sum("chars").alias("chars"))
    places = stored(source_places(volumes, weights, power), "places")
    blocks = F.ceil(F.col("volume") / block_chars)
    shares = stored(places.groupBy("place").agg(F.min("source").alias("name"), F.sum("chars").alias("volume"),
                                                F.sum("weight").alias("weight"))
                    .withColumn("blocks", blocks).withColumn("rate", F.col("weight") * F.col("blocks") / F.col("volume")), "shares")
    slots = stored(served_slots(shares), "slots")
    turns = slots.groupBy("place").agg(F.count(F.lit(1)).alias("turns"))
    plan = stored(places.select(F.col("source").alias("known"), "place")
                  .join(shares.select("place", "volume", "blocks"), "place").join(turns, "place"), "plan")

    # The place in its source's order: volume before the document's bucket, then within it.
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("known"))).drop("known")
    before = (placed.groupBy("place", "bucket").agg(F.sum("chars").alias("inside"))
              .withColumn("before", F.sum("inside").over(Window.partitionBy("place").orderBy("bucket")) - F.col("inside"))
              .select("place", "bucket", "before"))
    within = Window.partitionBy("place", "bucket").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce("within", F.lit(0))
    ordered = (placed.withColumn("within", F.sum("chars").over(within)).join(before, ["place", "bucket"])
               .withColumn("block", F.floor(start * F.col("blocks").cast("double") / F.col("volume"))))
    last = F.floor((F.col("turns") - 1 - F.col("block")) / F.col("blocks"))
    return (ordered.withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), last)))
            .withColumn("turn", F.col("epoch") * F.col("blocks") + F.col("block"))
            .join(slots, ["place", "turn"]).select("doc_id", "source", "epoch", "block", "slot"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in the order of a mixture that lifts small sources a little."""
    return mix_sources(read_table(spark, root, "documents"))
