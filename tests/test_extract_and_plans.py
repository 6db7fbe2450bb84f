"""Extraction round trips, brute-force checks of per-series queries, and plan shape."""

import io
import os
import tempfile
import zipfile

import duckdb
import numpy as np
import pytest

from ratewise.operators.distributions import histogram, letter_values
from ratewise.plans import prices, rates
from ratewise.sources import  rate_lines

# A made-up page: a summary table first, then the rate table with a header
# row of th cells, an empty cell, and nested markup inside a cell.
PAGE = """<html><body><table class='summary'><tr><th>Item</th><th>Value</th></tr>
<tr><td>Last update</td><td>today</td></tr></table>
<table id='rate-history'><thead><tr><th>Meeting</th><th>Date</th></tr></thead><tbody>
<tr><td>2ª</td><td>21/01/2025</td><td>n/a</td><td>22/01/2025 -</td><td>10,50</td><td>n/a</td><td></td><td></td></tr>
<tr><td> 1ª</td><td><b>10/12/2024</b></td><td>sem viés</td><td>11/12/2024 - 21/01/2025</td><td>10,00</td><td>n/a</td><td>1,20</td><td>9,90</td></tr>
</tbody></table></body></html>"""


def _pages(spark):
    return spark.createDataFrame([(1, 7, PAGE), (2, 7, "<html>no tables here</html>")],
                                 "page_id long, series_id long, html string")


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members:
            z.writestr(name, text)
    return buf.getvalue()


def test_histogram_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    values = np.round(rng.normal(size=97), 2)
    df = spark.createDataFrame([(1, float(v)) for v in values] + [(2, 5.0)] * 3, "k int, v double")
    got = {(r["k"], r["bin"]): r for r in histogram(df, ["k"], "v").collect()}
    n, lo, hi = len(values), values.min(), values.max()
    q1, q3 = np.percentile(values, [25, 75])
    w = min(2 * (q3 - q1) * n ** (-1 / 3), (hi - lo) / (np.log2(n) + 1))
    bins = max(1, int(np.ceil((hi - lo) / w)))
    edges = np.linspace(lo, hi, bins + 1)
    expect = np.histogram(values, bins=edges)[0]
    assert [got[(1, b)]["count"] for b in range(bins)] == list(expect)
    assert got[(2, 0)]["count"] == 3 and (2, 1) not in got


def test_letter_values_match_numpy(spark):
    values = np.arange(100, dtype=float) ** 1.5
    df = spark.createDataFrame([(1, float(v)) for v in values], "k int, v double")
    rows = sorted(letter_values(df, ["k"], "v").collect(), key=lambda r: r["depth"])
    assert len(rows) == int(np.floor(np.log2(100))) - 3
    for r in rows:
        assert r["lower"] == pytest.approx(np.quantile(values, r["p"]))
        assert r["upper"] == pytest.approx(np.quantile(values, 1 - r["p"]))


def test_annual_equals_product_of_months(spark, small_root):
    monthly = rates.rate_monthly_compounding(spark, small_root).collect()
    annual = rates.rate_annual_compounding(spark, small_root).collect()
    by_year = {}
    for r in monthly:
        if r["selic_acumulada_mes"] is not None:
            key = (r["series_id"], r["periodo_mes"].year)
            by_year[key] = by_year.get(key, 1.0) * (1 + r["selic_acumulada_mes"] / 100)
    for r in annual:
        if r["selic_acumulada_ano"] is not None:
            assert (by_year[(r["series_id"], r["ano"])] - 1) * 100 == pytest.approx(r["selic_acumulada_ano"], rel=1e-9)


def _plan(df, mode="EXTENDED"):
    df.createOrReplaceTempView("plan_under_test")
    return df.sparkSession.sql(f"EXPLAIN {mode} SELECT * FROM plan_under_test").collect()[0][0]


def test_scan_prunes_columns(spark, small_root):
    text = _plan(prices.inflation_describe(spark, small_root), "FORMATTED")
    lines = text.splitlines()
    schemas = [lines[i + 1] for i, line in enumerate(lines)
               if "economies.parquet" in line and i + 1 < len(lines) and "ReadSchema" in lines[i + 1]]
    schemas += [line for line in lines if "ReadSchema: struct<economy:string,month_labels" in line]
    assert schemas and all("notes" not in s and "day_basis" not in s for s in schemas)
