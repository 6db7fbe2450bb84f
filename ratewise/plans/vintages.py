"""What was known when: every version of the monthly rates, file by file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.rate_lines import typed_decisions
from ..sources.sinks import store_table
from ..sources.tables import Tables
from . import rates

RATES = ["meta_acumulada_mes", "selic_acumulada_mes"]


def _same(value: str, before: str) -> Column:
    close = F.abs(F.col(value) - F.col(before)) <= 1e-9 * F.greatest(F.abs(value), F.abs(before))
    return F.coalesce(close, F.col(value).isNull() & F.col(before).isNull())


def month_vintages(rate_history: DataFrame, rate_series: DataFrame, economies: DataFrame, holiday_calendars: DataFrame) -> DataFrame:
    """Versions of each series' monthly rates with the time from which and until which each was the newest.

    Every file is compounded as if it were its series' only one: for the
    monthly job it is a series of its own.  Files that follow each other and
    agree on a month form one version of it.
    """
    age = Window.partitionBy("series_id").orderBy("fetched_at", "file_name")
    file_key = F.xxhash64("series_id", "file_name")
    files = (rate_history.groupBy("series_id", "file_name").agg(F.max("fetched_at").alias("fetched_at"))
             .select("series_id", file_key.alias("file_key"), F.row_number().over(age).alias("file_no"), "fetched_at",
                     F.collect_list("fetched_at").over(age.rowsBetween(1, 1)).alias("next")))
    own = rate_series.join(files.select("series_id", "file_key"), "series_id").drop("series_id").withColumnRenamed("file_key", "series_id")
    typed = typed_decisions(rate_history.withColumn("series_id", file_key), latest_only=False)
    info = rates.effective_decisions_frame(typed, own, economies, with_series_info=True)
    months = rates.monthly_compounding_frame(rates.monthly_factors_frame(info, holiday_calendars)).withColumnRenamed("series_id", "file_key")

    each = Window.partitionBy("series_id", "periodo_mes").orderBy("file_no")
    seen = months.join(files, "file_key").withColumns({f"_{c}": F.lag(c).over(each) for c in ["file_no", *RATES]})
    goes_on = (F.col("_file_no") == F.col("file_no") - 1) & _same(RATES[0], f"_{RATES[0]}") & _same(RATES[1], f"_{RATES[1]}")
    versions = seen.withColumn("version", F.sum(F.when(goes_on, 0).otherwise(1)).over(each).cast("int"))
    first = [F.min_by(c, "file_no").alias(c) for c in RATES]
    return versions.groupBy("series_id", "periodo_mes", "version").agg(
        F.min_by("fetched_at", "file_no").alias("known_from"), F.get(F.max_by("next", "file_no"), F.lit(0)).alias("known_until"), *first)


def rate_month_vintages(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every version of each series' monthly rates, written to the table at ``path``.

    The table follows from the files alone, so a rerun writes the same rows.
    """
    t = Tables(spark, root)
    found = month_vintages(t.rate_history, t.rate_series, t.economies, t.holiday_calendars)
    return store_table(found, path or scratch_path(spark, "vintages"))
