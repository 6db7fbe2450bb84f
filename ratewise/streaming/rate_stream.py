"""Streaming ingest of fetched decision files.

Decision files land in a folder as Parquet (one file per fetched decision
file, the raw ``rate_history`` schema).  ``foreachBatch`` writes what each
micro-batch adds to folders of its own, so a batch replayed after a restart
writes the same folders again instead of adding rows twice.  Tables are pure
functions of all batches (newest version per key), so late files and batches
in any order give the same result.  Progress lives in the query's checkpoint
location; a store belongs to one checkpoint.

Keyed tables are stored as merged runs.  Batch n also takes in earlier runs, as
many as the lowest set bit of n + 1 says (the ranges of a binary indexed tree).
After n batches at most log2(n) runs hold the whole table, and each row is
written log2(n) times at most, with nothing to delete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import meetings, rates
from ..sources import rate_lines
from ..sources.schemas import SCHEMAS


def _write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")


def _read_epochs(spark: SparkSession, path: str, epochs: Iterable[int]) -> DataFrame:
    """Rows of the given batches only, with their ``epoch``; other batches aren't even listed."""
    return spark.read.option("basePath", path).parquet(*[f"{path}/epoch={k}" for k in sorted(epochs)])


def runs_up_to(epoch_id: int, after: int = -1) -> list[int]:
    """Runs that together hold all batches from ``after + 1`` to ``epoch_id``, newest first."""
    runs, count = [], epoch_id + 1
    while count > after + 1:
        runs.append(count - 1)
        count &= count - 1
    return runs


def _write_run(fresh: DataFrame, path: str, epoch_id: int, newest: Callable[[DataFrame], DataFrame]) -> None:
    """Store a batch's rows as a run, merged with the earlier runs that it takes in."""
    taken_in = runs_up_to(epoch_id - 1, after=(epoch_id + 1 & epoch_id) - 1)
    if taken_in:
        fresh = fresh.unionByName(_read_epochs(fresh.sparkSession, path, taken_in).drop("epoch"))
    _write_epoch(newest(fresh), path, epoch_id)


def _current(spark: SparkSession, path: str, newest: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The whole table as of the last batch, from its runs."""
    last = spark.read.parquet(path).agg(F.max("epoch")).first()[0] or 0
    return newest(_read_epochs(spark, path, runs_up_to(last)).drop("epoch"))


def _spread(batch: DataFrame) -> DataFrame:
    """The lines of a batch dealt out to all cores; a batch may be a few large files, each read by one task."""
    return batch.repartition("file_name", "row_no")


def _run(spark: SparkSession, source_dir: str, checkpoint: str, handler,
         max_files_per_trigger: int | None = None) -> None:
    reader = spark.readStream.schema(SCHEMAS["rate_history"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source_dir).writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------- decisions

def run_decision_stream(spark: SparkSession, source_dir: str, store: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Process every landed file not yet seen; safe to stop and rerun."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        typed = rate_lines.type_decision_cells(rate_lines.not_blank(_spread(batch))).persist()
        good, bad = rate_lines.split_by_error(typed, ["series_id", "file_name", "row_no", "fetched_at"])
        _write_epoch(bad, f"{store}/quarantine", epoch_id)
        versions = good.where(F.col("reuniao_data").isNotNull()).withColumnRenamed("file_name", "source_file")
        _write_run(versions, f"{store}/versions", epoch_id, meetings.newest_per_key)
        typed.unpersist()

    _run(spark, source_dir, checkpoint, handle, max_files_per_trigger)


def current_decisions(spark: SparkSession, store: str) -> DataFrame:
    """The decisions table as of the last processed batch."""
    return _current(spark, f"{store}/versions", meetings.newest_per_key).select(*meetings.UPSERT_COLUMNS)


# ---------------------------------------------------------------- monthly rates

MONTHLY_COLUMNS = ["series_id", "periodo_mes", "meta_acumulada_mes", "selic_acumulada_mes",
                   "business_days", "target_days"]


def newest_files(files: DataFrame) -> DataFrame:
    """Each series' newest file with all ``epochs`` that brought parts of it."""
    whole = files.groupBy("series_id", "file_name").agg(
        F.max("fetched_at").alias("fetched_at"), F.array_distinct(F.flatten(F.collect_set("epochs"))).alias("epochs"))
    newest = F.max_by(F.struct("file_name", "fetched_at", "epochs"), F.struct("fetched_at", "file_name"))
    return whole.groupBy("series_id").agg(newest.alias("newest")).select("series_id", "newest.*")


def run_monthly_stream(spark: SparkSession, source_dir: str, store: str, checkpoint: str,
                       rate_series: DataFrame, economies: DataFrame, holiday_calendars: DataFrame,
                       max_files_per_trigger: int | None = None) -> None:
    """Recompute the series whose newest file a batch brings, or brings a part of.

    Lines are stored by batch.  Of earlier batches only those are read again
    that hold other parts of these files, so a batch costs what it brings,
    however many came before.  Late files that are no longer the newest change
    nothing.  A series' rows in the last batch that changed it are the current ones.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(_spread(batch), f"{store}/lines", epoch_id)
        landed = _read_epochs(spark, f"{store}/lines", [epoch_id])
        files = landed.groupBy("series_id", "file_name").agg(
            F.max("fetched_at").alias("fetched_at"), F.array(F.lit(epoch_id).cast("long")).alias("epochs"))
        if epoch_id:
            known = _read_epochs(spark, f"{store}/files", runs_up_to(epoch_id - 1)).drop("epoch")
            files = files.unionByName(known.join(files, "series_id", "left_semi"))
        _write_epoch(newest_files(files).where(F.array_contains("epochs", epoch_id)), f"{store}/changed", epoch_id)
        changed = _read_epochs(spark, f"{store}/changed", [epoch_id]).drop("epoch")

        parts = {r.epoch for r in changed.select(F.explode("epochs").alias("epoch")).distinct().collect()}
        lines = (_read_epochs(spark, f"{store}/lines", parts | {epoch_id}).drop("epoch")
                 .join(changed, ["series_id", "file_name"], "left_semi"))
        typed = rate_lines.type_decision_cells(rate_lines.not_blank(lines)).persist()
        good, bad = rate_lines.split_by_error(typed, ["series_id", "file_name", "row_no"])
        _write_epoch(bad, f"{store}/quarantine", epoch_id)
        info = rates.effective_decisions_frame(good.select(*rates.INGEST_COLUMNS), rate_series,
                                               economies, with_series_info=True)
        monthly = rates.monthly_compounding_frame(rates.monthly_factors_frame(info, holiday_calendars))
        _write_epoch(monthly, f"{store}/monthly", epoch_id)
        typed.unpersist()
        # Written last: readers take a batch's months only once its files are listed.
        _write_run(changed, f"{store}/files", epoch_id, newest_files)

    _run(spark, source_dir, checkpoint, handle, max_files_per_trigger)


def current_monthly(spark: SparkSession, store: str) -> DataFrame:
    """Monthly compounded rates of each series as of the last batch that changed it."""
    last = _current(spark, f"{store}/files", newest_files).select("series_id", F.array_max("epochs").alias("epoch"))
    epochs = {r.epoch for r in last.select("epoch").distinct().collect()}
    return (_read_epochs(spark, f"{store}/monthly", epochs or {0}).join(last, ["series_id", "epoch"], "left_semi")
            .select(*MONTHLY_COLUMNS))
