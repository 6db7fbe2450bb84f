"""Price and meeting analyses against plain pandas on the small tables with odd rows."""

import numpy as np
import pandas as pd
import pytest

from ratewise.plans import prices, rates


@pytest.fixture(scope="module")
def monthly(spark, odd_root):
    frame = prices.price_sheet_ingest(spark, odd_root).toPandas().sort_values(["index_id", "periodo_mes"], ignore_index=True)
    assert frame["ipca_mes"].isna().any() and frame["index_id"].nunique() > 1
    return frame


@pytest.fixture(scope="module")
def decisions(spark, odd_root):
    return rates.rate_decisions_effective(spark, odd_root).toPandas()


@pytest.fixture(scope="module")
def lines(spark, odd_root):
    return rates.rate_history_ingest(spark, odd_root).toPandas()


def same(spark_frame, expected: pd.DataFrame, keys: list[str]):
    got = spark_frame.toPandas().sort_values(keys, ignore_index=True)
    expected = expected.sort_values(keys, ignore_index=True)[list(got.columns)]
    assert len(expected) > 0
    pd.testing.assert_frame_equal(got, expected, check_dtype=False, rtol=1e-9, atol=1e-9)


def complete_years(monthly):
    return monthly[monthly.groupby(["index_id", "ano"])["ipca_mes"].transform("count") == 12]


def test_trailing_windows(spark, odd_root, monthly):
    by_index = monthly.groupby("index_id")["ipca_mes"]
    out = monthly.assign(
        diff=by_index.diff(),
        infl_12m=by_index.transform(lambda v: ((1 + v / 100).rolling(12).apply(np.prod, raw=True) - 1) * 100),
        rolling_mean=by_index.transform(lambda v: v.rolling(12).mean()), rolling_std=by_index.transform(lambda v: v.rolling(12).std()))
    keys = ["index_id", "periodo_mes"]
    for query in (prices.inflation_first_difference, prices.twelve_month_inflation, prices.inflation_rolling_volatility):
        same(query(spark, odd_root), out, keys)


def test_extremes_by_calendar_month(spark, odd_root, monthly):
    def extremes(g):
        low, high = g[g["ipca_mes"] == g["ipca_mes"].min()], g[g["ipca_mes"] == g["ipca_mes"].max()]
        return pd.Series({"min_ipca": low["ipca_mes"].iloc[0], "max_ipca": high["ipca_mes"].iloc[0], "years_seen": len(g),
                          "min_year": low["ano"].min(), "max_year": high["ano"].min()})
    known = monthly.dropna(subset=["ipca_mes"])
    same(prices.seasonal_min_max(spark, odd_root), known.groupby(["index_id", "mes_num"])[["ipca_mes", "ano"]].apply(extremes).reset_index(),
         ["index_id", "mes_num"])


def test_complete_years(spark, odd_root, monthly):
    table = complete_years(monthly).pivot(index=["index_id", "ano"], columns="mes_num", values="ipca_mes")
    table.columns = [f"m{k:02d}" for k in table.columns]
    change = ((table["m12"] - table["m01"]) / table["m01"].where(table["m01"] != 0) * 100)
    out = table.assign(jan_value=table["m01"], dec_value=table["m12"], annual_change=change,
                       annual_mean=table.mean(axis=1), annual_std=table.std(axis=1)).reset_index()
    for query in (prices.inflation_year_month_pivot, prices.inflation_annual_change, prices.inflation_annual_volatility):
        same(query(spark, odd_root), out, ["index_id", "ano"])


def test_summaries_of_each_index(spark, odd_root, monthly):
    def summary(v):
        v = v.dropna()
        q1, q2, q3 = v.quantile([0.25, 0.5, 0.75])
        inside = v[v.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
        return pd.Series({"n": len(v), "mean": v.mean(), "std": v.std(), "min": v.min(), "max": v.max(), "p25": q1, "p50": q2, "p75": q3,
                          "q1": q1, "median": q2, "q3": q3, "whisker_low": inside.min(), "whisker_high": inside.max(),
                          "outliers": len(v) - len(inside)})
    out = monthly.dropna(subset=["ipca_mes"]).groupby("index_id")["ipca_mes"].apply(summary).unstack().reset_index()
    same(prices.inflation_describe(spark, odd_root), out, ["index_id"])
    same(prices.box_summary(spark, odd_root), out, ["index_id"])


def test_histogram_counts_every_value(spark, odd_root, monthly):
    bins = prices.inflation_histogram(spark, odd_root).toPandas()
    for index, b in bins.sort_values("bin").groupby("index_id"):
        values = monthly.loc[monthly["index_id"] == index, "ipca_mes"].dropna().to_numpy()
        assert list(b["bin"]) == list(range(len(b)))
        edges = [*b["lower"], b["upper"].iloc[-1]]
        assert edges[0] == values.min() and edges[-1] == values.max()
        expected = np.histogram(values, edges)[0] if len(set(edges)) > 1 else [len(values)]
        assert list(b["count"]) == list(expected)


def test_gaps_between_months(spark, odd_root, monthly):
    month = pd.PeriodIndex(pd.to_datetime(monthly["periodo_mes"]), freq="M")
    frame = monthly.assign(m=month.year * 12 + month.month)
    missing = frame.groupby("index_id")["m"].diff() - 1
    got = prices.monthly_gap_check(spark, odd_root).toPandas()
    assert sorted(got["missing_months"]) == sorted(missing[missing > 0])


def test_rates_of_each_series(spark, odd_root, decisions):
    d = decisions.assign(spread=decisions["target_pctaa"] - decisions["realised_pctaa"])
    same(rates.rate_spread(spark, odd_root), d, ["series_id", "start_date"])
    last = d.sort_values("start_date").groupby("series_id").tail(1).assign(decisions=lambda f: f["series_id"].map(d.groupby("series_id").size()))
    same(rates.latest_rate(spark, odd_root), last, ["series_id"])
    close = np.isclose(d["spread"], 0.11)
    counts = d.assign(close=close).groupby("series_id").agg(matches=("close", "sum"), with_spread=("spread", "count"), decisions=("close", "size"))
    same(rates.spread_match_count(spark, odd_root), counts.reset_index(), ["series_id"])


def test_rates_outside_their_band(spark, small_root):
    d = rates.rate_decisions_effective(spark, small_root).toPandas().query("band_unit == 'year'")
    below, above = d["realised_pctaa"] < d["band_floor"], d["realised_pctaa"] > d["band_ceiling"]
    got = rates.band_breaches(spark, small_root).toPandas()
    assert sorted(zip(got["series_id"], got["start_date"], got["side"])) == sorted(
        [*zip(d["series_id"][below], d["start_date"][below], ["below"] * below.sum()),
         *zip(d["series_id"][above], d["start_date"][above], ["above"] * above.sum())])
