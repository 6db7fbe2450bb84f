"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the
folder of the input tables.  All but the last return the columns of the
documents, so stages can be run, stored and repeated one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.llm.common import stored
from ratewise.llm.exact_dedup import exact_duplicates
from ratewise.llm.mixing import mix_sources
from ratewise.llm.near_dedup import near_duplicates
from ratewise.llm.packing import pack_documents
from ratewise.llm.tokens import vocabulary_path
from ratewise.llm.toxicity import held_out, learn_toxicity, toxicity_score
from ratewise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic; null and empty texts are clean, repeated rows share a score."""
    model = learn_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out("doc_id")))
    return docs.where(toxicity_score(model) < 0.5)


def numbered(docs: DataFrame) -> DataFrame:
    """Each row as one ``document`` beside a ``row_key``, the same each time they are read.

    Ids can be null or repeat, so decisions are joined back on this key.  It
    is made of the number of a row's file and its place there; documents
    that don't come straight from Parquet files are stored first.  As one
    struct, documents may have columns of any name.
    """
    spark = docs.sparkSession
    plan = docs._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or not plan.simpleString(1000).endswith("parquet"):
        docs = stored(docs, "documents")
    place = docs.metadataColumn("_metadata")
    rows = docs.select(F.struct("*").alias("document"), place["file_path"].alias("path"), place["row_index"].alias("at"))
    paths = sorted(r.path for r in rows.select("path").distinct().collect())
    files = spark.createDataFrame([(path, k) for k, path in enumerate(paths)], "path string, file long")
    # One row per file: small enough to send to every executor.
    return (rows.join(F.broadcast(files), "path")
            .select("document", (F.shiftleft("file", 40) + F.col("at")).alias("row_key")))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Numbered documents but those whose ``row_key`` is among the dropped ones."""
    return docs.join(dropped, "row_key", "left_anti").select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text, the one with the smallest id."""
    rows = numbered(docs)
    # A null id comes last, and the key decides between rows of one id.
    decided = exact_duplicates(rows.select(F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document.doc_id", "row_key")
                                           .alias("row"), "document.text"), id_col="row")
    return without(rows, decided.where("not kept").select("doc_id.row_key"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    rows = numbered(docs)
    decided = near_duplicates(rows.select("row_key", "document.text"), id_col="row_key", threshold=0.8)
    return without(rows, decided.where("not kept").select(F.col("doc_id").alias("row_key")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the order of the mixture, as often as it takes them, at least once."""
    rows = numbered(docs)
    turns = mix_sources(rows.select("row_key", "document.source", "document.text"), id_col="row_key").select(F.col("doc_id").alias("row_key"), "slot")
    return (rows.join(turns, "row_key").repartitionByRange("slot")
            .sortWithinPartitions("slot", "row_key").select("document.*"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids laid out in sequences of 2048; a null or empty text is its end mark, repeated rows are packed each."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
