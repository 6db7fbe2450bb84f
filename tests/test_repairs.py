"""Loads across sessions, quarantines and edge cases of single series; all rows are invented for the tests."""

import datetime as dt

import numpy as np
import pytest
from ratewise.plans import indicators, prices
from ratewise.session import checkpoint_root

STAGED = "series_id long, ano int, decada int, rate double"


def forget(spark, namespace="repair", tables=("data_dimensao", "indicadores_fato")):
    """What a new process without a persistent catalog starts from."""
    for table in tables:
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.{table}")


def test_shared_folder_set_on_the_context_is_used(spark):
    assert checkpoint_root(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_all_twelve_months_of_chosen_years(spark):
    monthly = spark.createDataFrame([(1, 2015, 2, 0.5), (1, 2024, 3, 0.7), (2, 1999, 1, 0.1)],
                                    "index_id long, ano int, mes_num int, ipca_mes double")
    sheets = spark.createDataFrame([(1, "AAA"), (2, "AAA")], "index_id long, economy string")
    economies = spark.createDataFrame([("AAA", [f"M{k}" for k in range(1, 13)])], "economy string, month_labels array<string>")
    got = [tuple(r) for r in prices.years_side_by_side(monthly, sheets, economies, (2015, 2020, 2024)).collect()]
    assert len(got) == 12 and got[1] == (1, 2, "M2", 0.5, None, None) and got[2] == (1, 3, "M3", None, None, 0.7)


def test_period_slice_has_no_hidden_bounds(spark, small_root):
    assert indicators.indicators_period_slice(spark, small_root).count() == indicators.indicators_monthly(spark, small_root).count()
