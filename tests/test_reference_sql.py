"""The Spark plans agree with the reference SQL run in DuckDB."""

import pytest

from ratewise.plans import indicators, prices, rates, reference_sql as R

from .compare import compare

CASES = [
    ("rate_history_ingest", rates.rate_history_ingest, R.RATE_HISTORY_INGEST),
    ("rate_decisions_effective", rates.rate_decisions_effective, R.RATE_DECISIONS_EFFECTIVE),
    ("rate_daily_business", rates.rate_daily_business, R.RATE_DAILY_BUSINESS),
    ("rate_monthly_compounding", rates.rate_monthly_compounding, R.RATE_MONTHLY_COMPOUNDING),
    ("rate_annual_compounding", rates.rate_annual_compounding, R.RATE_ANNUAL_COMPOUNDING),
    ("price_sheet_ingest", prices.price_sheet_ingest, R.PRICE_SHEET_INGEST),
    ("price_annual", prices.price_annual, R.PRICE_ANNUAL),
    ("indicators_monthly", indicators.indicators_monthly, R.INDICATORS_MONTHLY),
    ("holiday_dates_ingest", rates.holiday_dates_ingest, R.HOLIDAY_DATES_INGEST),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, small_root, name, fn, sql):
    assert compare(fn(spark, small_root), sql, small_root) is None


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_root, name, fn, sql):
    assert compare(fn(spark, odd_root), sql, odd_root) is None
