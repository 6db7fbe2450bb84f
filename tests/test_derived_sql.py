"""Analyses agree with their reference SQL, and follow from each other where no SQL states them."""

import io
import zipfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from ratewise.plans import  prices, profiles, rates, vintages
from ratewise.session import scratch_path
from ratewise.sources.tables import Tables

from .compare import  rows_match


def same_rows(a, b):
    assert rows_match([tuple(r) for r in a.collect()], [tuple(r) for r in b.select(*a.columns).collect()], a.columns) is None


@pytest.mark.parametrize("root", ["small_root", "odd_root"])
def test_newest_vintages_are_the_monthly_rates(spark, request, root):
    path = request.getfixturevalue(root)
    table = scratch_path(spark, "vintage-test")
    found = vintages.rate_month_vintages(spark, path, table)
    newest = found.where("known_until is null").select("series_id", "periodo_mes", *vintages.RATES)
    same_rows(newest, rates.rate_monthly_compounding(spark, path))
    assert found.where("known_from >= known_until or version < 1").isEmpty() and not found.where("known_until is not null").isEmpty()
    first = {tuple(r) for r in found.collect()}
    t = Tables(spark, path)
    twice = vintages.month_vintages(t.rate_history.union(t.rate_history), t.rate_series, t.economies, t.holiday_calendars)
    assert {tuple(r) for r in twice.collect()} == first


def test_null_profile_counts_cells(spark, small_root):
    got = {(r.table_name, r.column_name): (r.nulls, r.rows, r.has_nulls) for r in profiles.raw_null_profile(spark, small_root).collect()}
    for name in ("rate_history", "price_sheets"):
        table = getattr(Tables(spark, small_root), name)
        nulls = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in table.columns]).first().asDict()
        assert all(got[name, c] == (n, table.count(), n > 0) for c, n in nulls.items())
        assert got[name, "*"][0] == sum(nulls.values())


def test_normal_quantiles(spark, small_root):
    from statistics import NormalDist, fmean, pstdev
    values = {}
    for r in prices.price_sheet_ingest(spark, small_root).where("ipca_mes is not null").collect():
        values.setdefault(r.index_id, []).append(r.ipca_mes)
    expected = [(k, i, NormalDist().inv_cdf(i / (len(v) + 1)), (y - fmean(v)) / pstdev(v))
                for k, v in values.items() if pstdev(v) > 0 for i, y in enumerate(sorted(v), 1)]
    got = prices.normal_qq(spark, small_root).select("index_id", "i", "theoretical", "sample")
    assert rows_match([tuple(r) for r in got.collect()], expected, got.columns, rel=1e-6, abs_=1e-8) is None
