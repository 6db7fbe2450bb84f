"""Irregular step functions: a value holds from its start until the next start.

``effective_intervals`` turns start-dated rows into closed intervals;
``expand_business_days`` gives one row per business day (an as-of join done by
expansion); ``month_pieces`` cuts intervals at month ends and counts business
days per piece arithmetically, which compounding uses instead of day rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import is_weekday, weekday_count


def add_interval_ends(df: DataFrame, keys: list[str], start: str = "start_date",
                      end: str = "end_date", last_start: str = "last_start") -> DataFrame:
    """``end`` = day before the next start of the key; ``last_start`` = key's newest start.

    Starts must be unique per key.  Both windows share one partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(start)
    return df.withColumns({
        end: F.date_sub(F.lead(start).over(w), 1),
        last_start: F.max(start).over(Window.partitionBy(*keys)),
    })


def interval_last_day(start: str = "start_date", end: str = "end_date") -> Column:
    """The newest interval is open; the daily grid stops on its start day."""
    return F.coalesce(F.col(end), F.col(start))


def expand_business_days(intervals: DataFrame, holidays: DataFrame,
                         start: str = "start_date", end: str = "end_date",
                         calendar: str = "calendar_id") -> DataFrame:
    """One row per Monday-to-Friday non-holiday day of each interval.

    ``holidays`` is ``(calendar_id, holiday_date)``, a small fixed reference
    table, so it is broadcast.  A start on a weekend or holiday therefore
    takes effect on the next business day.
    """
    days = intervals.withColumn(
        "day", F.explode(F.sequence(F.col(start), interval_last_day(start, end))))
    days = days.where(is_weekday("day"))
    hol = F.broadcast(holidays.select(F.col("calendar_id").alias("_cal"),
                                      F.col("holiday_date").alias("_hday")))
    return days.join(hol, (F.col(calendar) == F.col("_cal")) & (F.col("day") == F.col("_hday")),
                     "left_anti")


def month_pieces(intervals: DataFrame, holidays_by_month: DataFrame,
                 start: str = "start_date", end: str = "end_date",
                 calendar: str = "calendar_id") -> DataFrame:
    """Cut each interval at month ends; ``n_days`` counts business days per piece.

    Weekdays are counted in closed form; holidays come from a broadcast
    ``(calendar_id, month_start, holiday_days)`` table filtered to the piece.
    The result has about one row per interval and month instead of one per day.
    """
    last = interval_last_day(start, end)
    pieces = intervals.withColumn("month_start", F.explode(F.sequence(
        F.trunc(start, "month"), F.trunc(last, "month"), F.expr("interval 1 month"))))
    pieces = pieces.withColumns({
        "piece_start": F.greatest(F.col(start), F.col("month_start")),
        "piece_end": F.least(last, F.last_day("month_start")),
    })
    hol = F.broadcast(holidays_by_month.select(
        F.col("calendar_id").alias("_cal"), F.col("month_start").alias("_month"), "holiday_days"))
    pieces = pieces.join(hol, (F.col(calendar) == F.col("_cal"))
                         & (F.col("month_start") == F.col("_month")), "left")
    in_piece = F.coalesce(F.size(F.filter(
        "holiday_days", lambda d: d.between(F.col("piece_start"), F.col("piece_end")))), F.lit(0))
    return (pieces.withColumn("n_days", (weekday_count("piece_start", "piece_end") - in_piece).cast("int"))
            .drop("_cal", "_month", "holiday_days"))
