"""Rate decisions: ingest, effective step function, business days, compounding.

Data flow::

    rate_history --latest file per series--> typed lines (+ quarantine)
      --> effective decisions (voided dropped, one per start, end from next start)
      --> business-day pieces per month --> monthly / annual compounded rates

All per-series windows partition by ``series_id``; after de-duplication a
series holds at most one decision per calendar day, so a window partition is
bounded by the length of its history, whatever the size of the raw input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..operators.compound import daily_factor, factor_to_pct, piece_factor
from ..operators.stepfun import add_interval_ends, expand_business_days, month_pieces
from ..sources import holidays as hol
from ..sources import rate_lines
from ..sources.tables import Tables, spread_by_key

INGEST_COLUMNS = ["series_id", "file_name", "row_no", "reuniao_num", "reuniao_data",
                  "reuniao_vies", "vigencia_inicio", "vigencia_fim", "meta_pctaa",
                  "tban_pctam", "taxa_pct", "taxa_pctaa"]
EFFECTIVE_COLUMNS = ["series_id", "start_date", "end_date", "meeting_date", "target_pctaa",
                     "realised_pctaa", "band_floor", "band_ceiling", "band_unit"]


def series_profile(rate_series: DataFrame, economies: DataFrame) -> DataFrame:
    """Series with their economy's calendar, day basis and regime dates.

    ``economies`` is a fixed reference table (one row per economy), so it is
    broadcast.
    """
    eco = economies.select("economy", "calendar_id", "day_basis", "month_labels",
                           "target_since", "band_annual_since")
    return rate_series.join(F.broadcast(eco), "economy", "left")


# ---------------------------------------------------------------- ingest

def rate_history_ingest_frame(rate_history: DataFrame) -> DataFrame:
    return rate_lines.typed_decisions(rate_history).select(*INGEST_COLUMNS)


def rate_history_quarantine_frame(rate_history: DataFrame) -> DataFrame:
    return rate_lines.rate_history_ingest_frames(rate_history)[1]


# ---------------------------------------------------------------- decisions

def effective_decisions_frame(typed: DataFrame, rate_series: DataFrame,
                              economies: DataFrame, with_series_info: bool = False) -> DataFrame:
    """One row per series and start date: the step function of effective rates.

    Voided meetings are dropped first.  When several decisions share a start,
    the latest meeting wins, then the earliest line.  Exact duplicate lines
    need no separate pass: they share a start and lose that tie-break.
    """
    prof = series_profile(rate_series, economies).select(
        "series_id", "voided_meetings", "target_since", "band_annual_since",
        "calendar_id", "day_basis", "price_index_id")
    d = typed.where(F.col("vigencia_inicio").isNotNull()).join(prof, "series_id", "left")
    d = d.where(~F.coalesce(F.array_contains("voided_meetings", F.col("reuniao_data")), F.lit(False)))
    before_target = F.coalesce(F.col("reuniao_data") < F.col("target_since"), F.lit(False))
    d = d.select(
        "series_id", F.col("vigencia_inicio").alias("start_date"),
        F.col("reuniao_data").alias("meeting_date"), "row_no",
        F.when(before_target, F.lit(None).cast("double")).otherwise(F.col("meta_pctaa")).alias("target_pctaa"),
        F.col("taxa_pctaa").alias("realised_pctaa"), F.col("taxa_pct").alias("published_pct"),
        F.when(before_target, F.col("meta_pctaa")).alias("band_floor"),
        F.when(before_target, F.col("tban_pctam")).alias("band_ceiling"),
        F.when(before_target, F.when(F.col("vigencia_inicio") < F.col("band_annual_since"), "month")
               .otherwise("year")).alias("band_unit"),
        "calendar_id", "day_basis", "price_index_id")
    w = Window.partitionBy("series_id").orderBy(
        "start_date", F.col("meeting_date").desc_nulls_last(), "row_no")
    d = d.withColumn("_prev_start", F.lag("start_date").over(w))
    d = d.where(F.col("_prev_start").isNull() | (F.col("_prev_start") != F.col("start_date")))
    d = add_interval_ends(d, ["series_id"])
    if with_series_info:
        return d
    return d.select(*EFFECTIVE_COLUMNS)


def typed_lines_by_series(t: Tables) -> DataFrame:
    """Typed decision lines, dealt out by series for the windows of ``effective_decisions_frame``."""
    return spread_by_key(rate_history_ingest_frame(t.rate_history), "series_id", counted=t.rate_history)


def effective_decisions(t: Tables) -> DataFrame:
    return effective_decisions_frame(typed_lines_by_series(t), t.rate_series, t.economies)


# ---------------------------------------------------------------- business days

def daily_business_frame(decisions_info: DataFrame, holiday_calendars: DataFrame) -> DataFrame:
    days = expand_business_days(decisions_info, hol.holiday_set(holiday_calendars))
    return days.select(
        "series_id", "day", "target_pctaa", "realised_pctaa",
        daily_factor("target_pctaa", "day_basis").alias("target_factor"),
        daily_factor("realised_pctaa", "day_basis").alias("realised_factor"))


def monthly_factors_frame(decisions_info: DataFrame, holiday_calendars: DataFrame) -> DataFrame:
    """Per series and month: business days and compounded growth factors.

    Includes the open month; callers drop what they must.
    """
    pieces = month_pieces(decisions_info, hol.holidays_by_month(holiday_calendars))
    pieces = pieces.withColumns({
        "tf": piece_factor("target_pctaa", "n_days", "day_basis"),
        "rf": piece_factor("realised_pctaa", "n_days", "day_basis"),
    })
    return (pieces.groupBy("series_id", "month_start").agg(
        F.sum("n_days").cast("int").alias("business_days"),
        F.coalesce(F.sum(F.when(F.col("target_pctaa").isNotNull(), F.col("n_days"))), F.lit(0))
        .cast("int").alias("target_days"),
        F.product("tf").alias("target_growth"),
        F.product("rf").alias("realised_growth"),
        F.max("last_start").alias("last_start"), F.max("price_index_id").alias("price_index_id"))
        .where(F.col("business_days") > 0))


def monthly_compounding_frame(monthly_factors: DataFrame, *kept: str) -> DataFrame:
    """Compounded rates of closed months; ``kept`` names further columns to keep, such as the series' price index."""
    closed = monthly_factors.where(F.col("month_start") < month_start("last_start"))
    return closed.select(
        "series_id", F.col("month_start").alias("periodo_mes"),
        factor_to_pct("target_growth").alias("meta_acumulada_mes"),
        factor_to_pct("realised_growth").alias("selic_acumulada_mes"),
        "business_days", "target_days", *kept)


def annual_compounding_frame(monthly_factors: DataFrame) -> DataFrame:
    """Years compound from their months: the product over a year's days."""
    yearly = (monthly_factors.groupBy("series_id", F.year("month_start").alias("ano"))
              .agg(F.product("target_growth").alias("tg"), F.product("realised_growth").alias("rg"),
                   F.sum("business_days").cast("int").alias("business_days"),
                   F.max("last_start").alias("last_start")))
    return (yearly.where(F.col("ano") < F.year("last_start"))
            .select("series_id", F.col("ano").cast("int").alias("ano"),
                    factor_to_pct("tg").alias("meta_acumulada_ano"),
                    factor_to_pct("rg").alias("selic_acumulada_ano"), "business_days"))


def _decisions_info(t: Tables) -> DataFrame:
    return effective_decisions_frame(typed_lines_by_series(t), t.rate_series, t.economies, with_series_info=True)


def monthly_factors(t: Tables) -> DataFrame:
    return monthly_factors_frame(_decisions_info(t), t.holiday_calendars)


# ---------------------------------------------------------------- queries

def rate_history_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed decision lines of each series' newest file; bad lines are left out."""
    return rate_history_ingest_frame(Tables(spark, root).rate_history)


def rate_history_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lines of each series' newest file that failed to parse, with the reason."""
    return rate_history_quarantine_frame(Tables(spark, root).rate_history)


def rate_decisions_effective(spark: SparkSession, root: str) -> DataFrame:
    """Each series' step function of effective target and realised rates."""
    return effective_decisions(Tables(spark, root))


def rate_daily_business(spark: SparkSession, root: str) -> DataFrame:
    """One row per series and business day with daily compounding factors."""
    t = Tables(spark, root)
    return daily_business_frame(_decisions_info(t), t.holiday_calendars)


def rate_monthly_compounding(spark: SparkSession, root: str) -> DataFrame:
    """Compounded monthly target and realised rates per series, closed months only."""
    return monthly_compounding_frame(monthly_factors(Tables(spark, root)))


def rate_annual_compounding(spark: SparkSession, root: str) -> DataFrame:
    """Compounded annual target and realised rates per series, closed years only."""
    return annual_compounding_frame(monthly_factors(Tables(spark, root)))


def business_day_calendar(spark: SparkSession, root: str, first_month: str = "1990-01",
                          last_month: str = "2025-12") -> DataFrame:
    """Weekdays, holidays and business days per calendar and month."""
    return hol.business_day_calendar(Tables(spark, root).holiday_calendars, first_month, last_month)


def holiday_dates_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One row per calendar and holiday date with the names falling on it."""
    return hol.holiday_dates(Tables(spark, root).holiday_calendars)


def holiday_names_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Each holiday's sorted list of dates, per calendar."""
    return hol.holiday_names_by_label(Tables(spark, root).holiday_calendars)


def rate_spread(spark: SparkSession, root: str) -> DataFrame:
    """Target minus realised annual rate for every effective decision."""
    d = effective_decisions(Tables(spark, root))
    return d.select("series_id", "start_date", "target_pctaa", "realised_pctaa",
                    (F.col("target_pctaa") - F.col("realised_pctaa")).alias("spread"))


def spread_match_count(spark: SparkSession, root: str, v: float = 0.11) -> DataFrame:
    """Per series, decisions whose spread equals ``v`` within floating tolerance."""
    s = rate_spread(spark, root)
    close = F.abs(F.col("spread") - F.lit(v)) <= F.lit(1e-8 + 1e-5 * abs(v))
    return s.groupBy("series_id").agg(
        F.count_if(F.coalesce(close, F.lit(False))).alias("matches"),
        F.count("spread").alias("with_spread"),
        F.count(F.lit(1)).alias("decisions"))


def band_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Decisions whose realised rate fell outside an annually quoted band."""
    d = effective_decisions(Tables(spark, root)).where(F.col("band_unit") == "year")
    below = F.col("realised_pctaa") < F.col("band_floor")
    above = F.col("realised_pctaa") > F.col("band_ceiling")
    return (d.where(F.coalesce(below, F.lit(False)) | F.coalesce(above, F.lit(False)))
            .select("series_id", "start_date", "realised_pctaa", "band_floor", "band_ceiling",
                    F.when(F.coalesce(below, F.lit(False)), "below").otherwise("above").alias("side")))


def latest_rate(spark: SparkSession, root: str) -> DataFrame:
    """Each series' currently effective decision and its number of decisions."""
    d = effective_decisions(Tables(spark, root))
    return d.groupBy("series_id").agg(
        F.max("start_date").alias("start_date"),
        F.max_by("meeting_date", "start_date").alias("meeting_date"),
        F.max_by("target_pctaa", "start_date").alias("target_pctaa"),
        F.max_by("realised_pctaa", "start_date").alias("realised_pctaa"),
        F.count(F.lit(1)).alias("decisions"))


def rolling_meeting_rate(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """Moving mean and sample deviation of the target over the last ``n`` decisions."""
    from ..operators.series import full_window_stats
    d = effective_decisions(Tables(spark, root))
    return full_window_stats(d, ["series_id"], "start_date", "target_pctaa", n,
                             mean_name="rolling_mean", std_name="rolling_std"
                             ).select("series_id", "start_date", "target_pctaa",
                                      "rolling_mean", "rolling_std")
