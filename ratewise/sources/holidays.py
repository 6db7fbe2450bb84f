"""Holiday calendars: from the wide published sheet to long date tables.

The sheet has one column per holiday, each its own padded list of ISO dates,
so a row means nothing beyond its cells.  All outputs here are keyed by
``calendar_id`` and are small, fixed-size reference tables (a few calendars
times a few thousand dates), which is what lets the rate jobs broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import text as tx
from ..functions.dates import weekday_count
from .html import table_records
from .schemas import HOLIDAY_COLUMNS

# Month names of published holiday pages, January first.
PAGE_MONTHS = ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez"]


def holiday_cells(calendars: DataFrame) -> DataFrame:
    """``(calendar_id, holiday, holiday_date)`` for every non-null cell."""
    long = calendars.unpivot("calendar_id", HOLIDAY_COLUMNS, "holiday", "cell")
    return (long.where(F.col("cell").isNotNull())
            .select("calendar_id", "holiday", tx.parse_iso_date("cell").alias("holiday_date"))
            .where(F.col("holiday_date").isNotNull()))


def holiday_dates(calendars: DataFrame) -> DataFrame:
    """One row per calendar and distinct date, with the sorted holiday names."""
    return (holiday_cells(calendars)
            .groupBy("calendar_id", "holiday_date")
            .agg(F.sort_array(F.collect_set("holiday")).alias("names"))
            .select("calendar_id", "holiday_date", F.year("holiday_date").alias("year"), "names"))


def holiday_names_by_label(calendars: DataFrame) -> DataFrame:
    """Each holiday name's ascending list of distinct dates, per calendar."""
    return (holiday_cells(calendars)
            .groupBy("calendar_id", "holiday")
            .agg(F.sort_array(F.collect_set("holiday_date")).alias("dates"))
            .select("calendar_id", "holiday", "dates",
                    F.size("dates").alias("n_dates"),
                    F.year(F.get("dates", 0)).alias("first_year"),
                    F.year(F.element_at("dates", -1)).alias("last_year")))


def holiday_set(calendars: DataFrame) -> DataFrame:
    """Distinct ``(calendar_id, holiday_date)`` pairs falling on weekdays."""
    return (holiday_cells(calendars)
            .select("calendar_id", "holiday_date")
            .where(F.dayofweek("holiday_date").between(2, 6))
            .distinct())


def holidays_by_month(calendars: DataFrame) -> DataFrame:
    """Weekday holidays grouped per calendar and month, as a date array.

    Compounding joins rate intervals to this on ``(calendar_id, month_start)``
    and counts the holidays inside each interval with an array filter, so no
    per-day rows are needed.
    """
    return (holiday_set(calendars)
            .groupBy("calendar_id", F.trunc("holiday_date", "month").alias("month_start"))
            .agg(F.collect_list("holiday_date").alias("holiday_days")))


def business_day_calendar(calendars: DataFrame, first_month: str = "1990-01",
                          last_month: str = "2025-12") -> DataFrame:
    """Weekdays, holidays and business days per calendar and month in a range."""
    grid = calendars.select("calendar_id").distinct().select(
        "calendar_id",
        F.explode(F.sequence(F.to_date(F.lit(first_month + "-01")),
                             F.to_date(F.lit(last_month + "-01")),
                             F.expr("interval 1 month"))).alias("month_start"))
    hol = (holiday_set(calendars)
           .groupBy("calendar_id", F.trunc("holiday_date", "month").alias("month_start"))
           .agg(F.count("*").alias("holidays")))
    out = (grid.join(hol, ["calendar_id", "month_start"], "left")
           .select("calendar_id", "month_start",
                   weekday_count("month_start", F.last_day("month_start")).alias("weekdays"),
                   F.coalesce("holidays", F.lit(0)).cast("int").alias("holidays")))
    out = out.withColumn("business_days", (F.col("weekdays") - F.col("holidays")).cast("int"))
    w = Window.partitionBy("calendar_id").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return out.withColumn("cum_business_days", F.sum("business_days").over(w).cast("bigint"))


def movable_holidays(pages: DataFrame) -> DataFrame:
    """``(calendar_id, holiday, holiday_date)`` from pages that list movable holidays by year.

    ``pages`` holds ``calendar_id`` and ``html``.  The table's first row names
    the columns, its first column numbers the rows, and dates spell the month.
    The day before each carnival is a holiday of its own.
    """
    cells = table_records(pages, "calendar_id").where("column_no > 0")
    listed = cells.select("calendar_id", F.col("column_name").alias("holiday"),
                          tx.named_month_date("value", PAGE_MONTHS).alias("holiday_date")).where("holiday_date is not null")
    eve = listed.where(F.col("holiday") == "Carnaval").select(
        "calendar_id", F.lit("Pré Carnaval").alias("holiday"), F.date_sub("holiday_date", 1).alias("holiday_date"))
    return listed.union(eve).distinct()


def easter_sundays(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """``(year, easter)`` of the Gregorian calendar, both years included.

    The epact gives the age of the moon at the start of the year, and from it
    the full moon of spring; Easter is the Sunday behind it.
    """
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    steps = years.selectExpr("year", "year % 19 AS cycle", "year div 100 AS century", "year % 100 AS rest")
    steps = steps.selectExpr("*", "(century - century div 4 - (8 * century + 13) div 25 + 19 * cycle + 15) % 30 AS moon")
    # Two corrections keep the full moon from falling on the same late day twice in a cycle.
    steps = steps.selectExpr("*", "moon - (moon div 28) * (1 - (29 div (moon + 1)) * ((21 - cycle) div 11)) AS full_moon")
    weekday = "(year + year div 4 + full_moon + 2 - century + century div 4) % 7"
    return steps.selectExpr("year", f"date_add(make_date(year, 3, 28), CAST(full_moon - {weekday} AS INT)) AS easter")


def rule_dates(rules: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """``(calendar_id, holiday, holiday_date)`` of every rule and year, both years included.

    A rule counts days from Easter Sunday or names a month and a day.  It
    starts in its ``first_year``, or has always been kept where that is null.
    A rule that states no date, or one the year doesn't have, gives none.
    """
    years = rules.withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year)))).where(
        F.col("first_year").isNull() | (F.col("year") >= F.col("first_year")))
    dated = years.join(easter_sundays(rules.sparkSession, first_year, last_year), "year")
    fixed = F.when(F.col("month").isNotNull() & F.col("day").isNotNull(),
                   F.try_to_date(F.concat_ws("-", F.lpad("year", 4, "0"), "month", "day"), "yyyy-M-d"))
    date = F.when(F.col("easter_offset").isNotNull(), F.date_add("easter", F.col("easter_offset"))).otherwise(fixed)
    return dated.select("calendar_id", "holiday", date.alias("holiday_date")).where("holiday_date is not null").distinct()
