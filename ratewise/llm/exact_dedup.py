"""Exact duplicates by a tree of merges over sorted digest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.llm.common import stored, text_or_empty
from ratewise.sources.tables import read_table


def merged_digests(digests: DataFrame, runs: int = 64, fan_in: int = 8,
                   keep: str = "smallest") -> DataFrame:
    """One row per distinct text: digest, size, check, keep_id and group_size.

    Every document belongs to one of ``runs`` runs, chosen by its id.  A round
    merges ``fan_in`` neighbouring runs, and rounds repeat until one run is
    left.  Within a run each text is down to one entry, so copies of one text
    reach a round as at most ``fan_in`` entries per earlier run, whatever their
    number was.  The survivor travels as a record of id, length and second
    hash; Spark aggregates such records over sorted input, so each run is
    sorted by digest before it is merged.  Texts count as equal only where
    digest, length and second hash all agree.
    """
    best, last = (F.max, F.col("doc_id").isNotNull()) if keep == "largest" else (F.min, F.col("doc_id").isNull())
    key = ["run", "digest", "size", "check"]
    entry = F.struct(last.alias("last"), "doc_id", "size", "check")
    level = (digests.withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)))
             .groupBy(*key).agg(best(entry).alias("survivor"), F.count(F.lit(1)).alias("group_size")))
    while runs > 1:
        runs = -(-runs // fan_in)
        level = (level.withColumn("run", F.floor(F.col("run") / fan_in))
                 .groupBy(*key).agg(best("survivor").alias("survivor"),
                                    F.sum("group_size").alias("group_size")))
    return level.select("digest", "size", "check", F.col("survivor.doc_id").alias("keep_id"), "group_size")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest", runs: int = 64, fan_in: int = 8) -> DataFrame:
    """For every row, the document that stays of all with the same text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``; other columns
    of ``docs`` are not read.  A null text equals an empty one.  ``keep`` names
    the id that stays, ``smallest`` or ``largest``.  Rows that repeat both id
    and text share one decision and are all marked kept; a null id stays only
    where no copy has an id.  An empty table gives no rows.
    """
    text = text_or_empty(text_col)
    digests = stored(docs.select(F.col(id_col).alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"),
                                 F.octet_length(text).alias("size"), F.xxhash64(text).alias("check")), "digests")
    # Only texts with copies are joined back, from a stored table: a text that
    # holds a large part of all rows is then a skewed join, which Spark splits.
    groups = stored(merged_digests(digests, runs, fan_in, keep).where("group_size > 1"), "copies")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (digests.join(groups, ["digest", "size", "check"], "left")
            .select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Copies among all documents; of equal texts the newest, with the largest id, stays."""
    return exact_duplicates(read_table(spark, root, "documents"), keep="largest")


DOCUMENT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
