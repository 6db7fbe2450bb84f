"""Small hand-built inputs with answers worked out from the definitions."""

import datetime as dt
import math

import numpy as np
import pytest

from ratewise.operators import autocorrelation
from ratewise.operators.correlation import cross_correlation, linear_fit, pearson
from ratewise.operators.quantiles import iqr_flags
from ratewise.plans import rates
from ratewise.sources import holidays
from ratewise.sources.schemas import SCHEMAS


def _economies(spark, basis=252, target_since=None, band_since=None):
    labels = ["JAN", "FEV", "MAR", "ABR", "MAI", "JUN", "JUL", "AGO", "SET", "OUT", "NOV", "DEZ"]
    return spark.createDataFrame([("AAA", "Test", 1, basis, labels, target_since, band_since, None)],
                                 SCHEMAS["economies"])


def _series(spark, voided=None):
    return spark.createDataFrame([(1, "AAA", "s", None, voided)], SCHEMAS["rate_series"])


def _history(spark, lines):
    """Decision lines (newest first) of one made-up file: (num, date, validity, target, realised)."""
    ts = dt.datetime(2025, 1, 1)
    rows = [(1, "f1.tsv", i, ts, num, d, "n/a", v, t, "n/a", "", a) for i, (num, d, v, t, a) in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMAS["rate_history"])


def _calendar(spark, dates=()):
    cols = SCHEMAS["holiday_calendars"].fieldNames()
    rows = [tuple([1, d] + [None] * (len(cols) - 2)) for d in dates] or [tuple([1] + [None] * (len(cols) - 1))]
    return spark.createDataFrame(rows, SCHEMAS["holiday_calendars"])


def _monthly(spark, lines, hol=(), **eco):
    typed = rates.rate_history_ingest_frame(_history(spark, lines))
    info = rates.effective_decisions_frame(typed, _series(spark), _economies(spark, **eco), with_series_info=True)
    return rates.monthly_compounding_frame(rates.monthly_factors_frame(info, _calendar(spark, hol)))


def test_one_rate_for_a_whole_month(spark):
    lines = [(" 2ª", "31/07/1996", "01/08/1996 -", "20,00", ""),
             ("1ª", "30/06/1996", "01/07/1996 - 31/07/1996", "23,28", "23,28")]
    rows = {r["periodo_mes"]: r for r in _monthly(spark, lines).collect()}
    july = rows[dt.date(1996, 7, 1)]
    assert july["business_days"] == 23
    assert july["meta_acumulada_mes"] == pytest.approx(1.9285287332, abs=1e-9)
    assert dt.date(1996, 8, 1) not in rows  # the month of the newest start is open


def test_weekend_start_and_holidays(spark):
    # A Saturday start applies from Monday; 1997-02-10 and 1997-02-11 are made-up holidays.
    lines = [(" 2ª", "01/03/1997", "01/03/1997 -", "20,00", ""),
             ("1ª", "31/01/1997", "01/02/1997 - 28/02/1997", "26,14", "26,14")]
    feb = _monthly(spark, lines, hol=["1997-02-10", "1997-02-11"]).collect()[0]
    assert feb["business_days"] == 18
    assert feb["meta_acumulada_mes"] == pytest.approx(1.6725634167, abs=1e-9)


def test_partly_null_target_month(spark):
    lines = [(" 3ª", "31/03/1999", "01/04/1999 -", "40,00", ""),
             (" 2ª", "05/03/1999", "05/03/1999 - 31/03/1999", "45,00", "44,95"),
             ("1ª", "01/02/1999", "01/02/1999 - 04/03/1999", "37,34", "37,34")]
    rows = {r["periodo_mes"]: r for r in _monthly(
        spark, lines, target_since=dt.date(1999, 3, 5), band_since=dt.date(1999, 1, 1)).collect()}
    march = rows[dt.date(1999, 3, 1)]
    assert march["business_days"] == 23 and march["target_days"] == 19
    expected = ((1.45 ** (19 / 252)) - 1) * 100
    assert march["meta_acumulada_mes"] == pytest.approx(expected, abs=1e-12)


def test_voided_decision_is_ignored(spark):
    lines = [(" 3ª", "01/12/1997", "01/12/1997 -", "39,87", ""),
             (" 2ª", "04/11/1997", "05/11/1997 - 30/11/1997", "45,90", "45,90"),
             ("1ª", "30/10/1997", "01/11/1997 - 30/11/1997", "45,67", "45,67")]
    typed = rates.rate_history_ingest_frame(_history(spark, lines))
    eff = rates.effective_decisions_frame(typed, _series(spark, voided=[dt.date(1997, 11, 4)]),
                                          _economies(spark)).collect()
    assert [r["target_pctaa"] for r in sorted(eff, key=lambda r: r["start_date"])] == [45.67, 39.87]


def test_malformed_lines_are_quarantined(spark):
    lines = [("2ª", "31/02/2024", "01/03/2024 -", "10,00", ""),  # impossible date, made up
             ("1ª", "01/01/2024", "02/01/2024 - 29/02/2024", "n/d", "9,90")]
    good, bad = rates.rate_lines.rate_history_ingest_frames(_history(spark, lines))
    assert good.count() == 0
    assert sorted(r["reason"] for r in bad.collect()) == ["unparseable meta_pctaa", "unparseable reuniao_data"]


def test_shared_holiday_date_counts_once(spark):
    cols = SCHEMAS["holiday_calendars"].fieldNames()
    row = [1] + [None] * (len(cols) - 1)
    row[cols.index("good_friday")] = "2000-04-21"
    row[cols.index("heroes_day")] = "2000-04-21"
    cal = spark.createDataFrame([tuple(row)], SCHEMAS["holiday_calendars"])
    got = holidays.holiday_dates(cal).collect()
    assert len(got) == 1 and got[0]["names"] == ["good_friday", "heroes_day"]
    bdc = holidays.business_day_calendar(cal, "2000-04", "2000-04").collect()[0]
    assert (bdc["weekdays"], bdc["holidays"], bdc["business_days"]) == (20, 1, 19)


X = [1.0, 2.0, 3.0, 4.0, 5.0]
Y = [2.0, 1.0, 4.0, 3.0, 5.0]


def test_acf_and_pacf(spark):
    rows = [("known", t, x) for t, x in enumerate(X)] + [("known", 9, None)] + [("constant", t, 0.1) for t in range(9)] + [("one", 1, 1.0)]
    df = spark.createDataFrame(rows[::-1], "k string, t int, v double")
    r = autocorrelation.acf(df, ["k"], "t", "v").orderBy("lag").collect()
    assert {x.k for x in r} == {"known"} and [round(x.acf, 10) for x in r] == [1.0, 0.4, -0.1, -0.4, -0.4]
    assert r[0].band is None and r[1].band == pytest.approx(1.96 / 5 ** 0.5) and r[2].band == pytest.approx(1.96 * (1.32 / 5) ** 0.5)
    p = autocorrelation.pacf(df, ["k"], "t", "v").orderBy("lag").collect()
    assert [x.lag for x in p] == [0, 1, 2, 3, 4] and p[0].pacf == 1 and p[0].band is None and p[4].band == pytest.approx(1.96 / 5 ** 0.5)
    assert p[1].pacf == pytest.approx(0.4) and p[2].pacf == pytest.approx(-0.309524, abs=1e-6)


def test_pacf_solves_the_yule_walker_equations(spark):
    y = np.random.default_rng(7).normal(size=80).cumsum()
    df = spark.createDataFrame([(1, t, float(v)) for t, v in enumerate(y)], "k int, t int, v double")
    r = [x.acf for x in autocorrelation.acf(df, ["k"], "t", "v").orderBy("lag").collect()]
    d = y - y.mean()
    assert len(r) == 21 and r == pytest.approx([d[:80 - k] @ d[k:] / (d @ d) for k in range(21)])
    got = autocorrelation.pacf(df, ["k"], "t", "v")
    for x in got.where("lag > 0").collect():
        order = np.arange(x.lag)
        assert x.pacf == pytest.approx(np.linalg.solve(np.array(r)[abs(order[:, None] - order)], r[1:x.lag + 1])[-1], abs=1e-9)
    assert "Python" not in got._jdf.queryExecution().toString()


def _pairs(spark):
    return spark.createDataFrame([(1, i, x, y) for i, (x, y) in enumerate(zip(X, Y))], "k int, t int, x double, y double")


def test_pearson_and_regression(spark):
    p = pearson(_pairs(spark), ["k"], "x", "y").collect()[0]
    assert p["r"] == pytest.approx(0.8) and p["p_value"] == pytest.approx(0.104088, abs=1e-6)
    f = linear_fit(_pairs(spark), ["k"], "x", "y").collect()[0]
    assert f["slope"] == pytest.approx(0.8) and f["intercept"] == pytest.approx(0.6)


def test_cross_correlation(spark):
    rows = cross_correlation(_pairs(spark), ["k"], "t", "x", "y", max_lag=3).collect()
    got = [round(r["ccf"], 10) for r in sorted(rows, key=lambda r: r["lag"])]
    assert got == [-0.2, -0.2, 0.5, 0.8, 0.2, 0.0, -0.5]


def test_iqr_fences(spark):
    values = [8, 28, 35, 35, 42, 42, 49, 63, 77]
    df = spark.createDataFrame([(1, i, float(v)) for i, v in enumerate(values)], "k int, i int, v double")
    std = {r["v"] for r in iqr_flags(df, ["k"], "v").collect() if r["is_outlier"]}
    ref = {r["v"] for r in iqr_flags(df, ["k"], "v", upper_anchor="q1").collect() if r["is_outlier"]}
    assert std == {8.0, 77.0} and ref == {8.0, 63.0, 77.0}
