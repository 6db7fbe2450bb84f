"""Holiday calendars built from rules and from published pages, as dates and as the wide sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.layout import join_by_position, lists_side_by_side
from ..sources.holidays import rule_dates
from ..sources.schemas import HOLIDAY_COLUMNS
from ..sources.sinks import write_delimited
from ..sources.tables import Tables, read_delimited

# Sheet columns that a published page fills, with the page's names of these holidays.
MOVABLE_COLUMNS = {"easter": "Páscoa", "carnival": "Carnaval", "corpus_christi": "Corpus Christi", "carnival_eve": "Pré Carnaval"}


def holiday_calendar_from_rules(spark: SparkSession, root: str, first_year: int = 1951, last_year: int = 2178) -> DataFrame:
    """Holidays of every calendar for a range of years, worked out from its rules."""
    dates = rule_dates(Tables(spark, root).holiday_rules, first_year, last_year)
    return dates.groupBy("calendar_id", "holiday_date").agg(F.sort_array(F.collect_set("holiday")).alias("names")).select(
        "calendar_id", "holiday_date", F.year("holiday_date").alias("year"), "names")


def holiday_sheet(rules: DataFrame, movable: DataFrame, first_year: int = 1951, last_year: int = 2078) -> DataFrame:
    """The wide sheet: one column per holiday, each its own ascending list of dates.

    ``movable`` holds ``calendar_id, holiday, holiday_date`` as read from a
    published page.  Its four holidays come from there alone, the other ten
    from the rules.  Both halves are joined by position.
    """
    fixed = [c for c in HOLIDAY_COLUMNS if c not in MOVABLE_COLUMNS]
    names = F.create_map(*[F.lit(v) for column, page in MOVABLE_COLUMNS.items() for v in (page, column)])
    generated = lists_side_by_side(rule_dates(rules, first_year, last_year), ["calendar_id"], "holiday", "holiday_date", fixed)
    published = lists_side_by_side(movable.withColumn("holiday", F.try_element_at(names, F.col("holiday"))), ["calendar_id"],
                                   "holiday", "holiday_date", list(MOVABLE_COLUMNS))
    return join_by_position(generated, published, ["calendar_id"], "row_no", how="full").select("calendar_id", "row_no", *HOLIDAY_COLUMNS)


def publish_holiday_sheet(rules: DataFrame, movable: DataFrame, path: str, first_year: int = 1951, last_year: int = 2078) -> DataFrame:
    """Write the sheet to ``path`` as comma-separated text with a header and return it as read back."""
    write_delimited(holiday_sheet(rules, movable, first_year, last_year), path, sep=",")
    types = {"calendar_id": "int", "row_no": "int", **dict.fromkeys(HOLIDAY_COLUMNS, "date")}
    sheet, problems = read_delimited(rules.sparkSession, path, types, sep=",")
    if problems:
        raise ValueError("; ".join(problems))
    return sheet
