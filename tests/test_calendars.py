"""Holidays from rules, the wide sheet and joins by position; rules and dates here are invented for the tests."""

import datetime as dt

import pytest

from ratewise.operators.layout import join_by_position, lists_side_by_side
from ratewise.plans import calendars
from ratewise.session import scratch_path
from ratewise.sources import holidays
from ratewise.sources.schemas import HOLIDAY_COLUMNS, SCHEMAS
from ratewise.sources.tables import Tables


def test_easter_sundays(spark):
    easter = {r.year: r.easter for r in holidays.easter_sundays(spark, 1583, 4099).collect()}
    known = ["1818-03-22", "1886-04-25", "1943-04-25", "1951-03-25", "1954-04-18", "1981-04-19", "2000-04-23", "2008-03-23", "2038-04-25",
             "2049-04-18", "2076-04-19", "2078-04-03", "2285-03-22"]
    assert [str(easter[int(d[:4])]) for d in known] == known
    assert len(easter) == 2517 and all(d.weekday() == 6 and (3, 22) <= (d.month, d.day) <= (4, 25) for d in easter.values())


def test_rules_give_the_published_calendars(spark, small_root):
    published = {(r.calendar_id, r.holiday_date, tuple(r.names)) for r in holidays.holiday_dates(Tables(spark, small_root).holiday_calendars).collect()}
    got = calendars.holiday_calendar_from_rules(spark, small_root, 1951, 2078).collect()
    assert {(r.calendar_id, r.holiday_date, tuple(r.names)) for r in got} == published and len(got) == len(published)
    assert all(r.year == r.holiday_date.year for r in got)
    assert calendars.holiday_calendar_from_rules(spark, small_root).agg({"year": "max"}).first()[0] == 2178


RULES = [(1, 1, "leap", 2, 29, None, None), (2, 1, "later", 5, 1, None, 2001), (3, 1, "eve", None, None, -1, None), (4, 1, "broken", 4, None, None, None),
         (5, 1, "broken", 4, 31, None, None), (6, 1, "eve too", None, None, -1, None), (7, 1, "leap", 2, 29, None, None), (8, 1, "both", 1, 1, 1, None)]


def test_rules_with_missing_and_impossible_dates(spark):
    rules = spark.createDataFrame(RULES, SCHEMAS["holiday_rules"])
    got = {(r.holiday, str(r.holiday_date)) for r in holidays.rule_dates(rules, 2000, 2001).collect()}
    assert got == {("leap", "2000-02-29"), ("later", "2001-05-01"), ("eve", "2000-04-22"), ("eve", "2001-04-14"), ("eve too", "2000-04-22"),
                   ("eve too", "2001-04-14"), ("both", "2000-04-24"), ("both", "2001-04-16")}


def test_ragged_lists_and_joins_by_position(spark):
    rows = [(1, "a", 3), (1, "a", 1), (1, "a", 1), (1, "b", 7), (1, "c", 9), (2, "b", None), (None, "b", 5)]
    wide = lists_side_by_side(spark.createDataFrame(rows, "k int, name string, v int"), ["k"], "name", "v", ["a", "b"])
    assert {tuple(r) for r in wide.collect()} == {(1, 0, 1, 7), (1, 1, 3, None), (None, 0, None, 5)}
    left = spark.createDataFrame([(1, 5, "x"), (1, 9, "y"), (None, 1, "n")], "k int, at int, l string")
    right = spark.createDataFrame([(1, 2, "p"), (None, 4, "q"), (3, 1, "r")], "k int, at int, r string")
    assert {tuple(r) for r in join_by_position(left, right, ["k"], "at").collect()} == {(1, 0, "x", "p"), (None, 0, "n", "q")}
    assert {tuple(r) for r in join_by_position(left, right, ["k"], "at", how="full").collect()} == {
        (1, 0, "x", "p"), (1, 1, "y", None), (None, 0, "n", "q"), (3, 0, None, "r")}


def test_sheet_keeps_every_date_of_both_sources(spark, small_root):
    rules = Tables(spark, small_root).holiday_rules
    days = [dt.date(2000, 1, 1) + dt.timedelta(days=k) for k in range(300)]
    movable = spark.createDataFrame([(1, "Páscoa", d) for d in days] + [(99, "Carnaval", days[0]), (1, "Natal", days[0])],
                                    "calendar_id int, holiday string, holiday_date date")
    sheet = calendars.publish_holiday_sheet(rules, movable, scratch_path(spark, "sheet-test"), 1951, 2000)
    assert sheet.columns == ["calendar_id", "row_no", *HOLIDAY_COLUMNS]
    rows = sheet.collect()
    one = sorted((r for r in rows if r.calendar_id == 1), key=lambda r: r.row_no)
    assert [r.easter for r in one] == days and [r.row_no for r in one] == list(range(300))
    expected = sorted(r.holiday_date for r in holidays.rule_dates(rules, 1951, 2000).where("calendar_id = 1 and holiday = 'christmas'").collect())
    assert [r.christmas for r in one] == expected + [None] * (300 - len(expected)) and all(r.carnival is None for r in one)
    assert [(r.row_no, r.carnival) for r in rows if r.calendar_id == 99] == [(0, days[0])]
