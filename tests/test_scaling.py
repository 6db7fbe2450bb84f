"""Work per series stays small when there are many of them."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from ratewise.operators import distributions
from ratewise.plans import  rates, studies
from ratewise.sources import rate_lines
from ratewise.sources.tables import Tables, spread_by_key


def test_densities_of_equal_groups_are_computed_together():
    values = np.sort(np.random.default_rng(5).normal(size=(50, 30)), axis=1)
    batch = pa.RecordBatch.from_pydict({"k": list(range(50)), "vals": values.tolist()})
    (found,) = distributions._density_grids([batch], 100, 0.0)
    assert found.column("k").to_pylist() == list(range(50))
    for y, grid in zip(values, found.column("grid").to_pylist()):
        h, last = y.std(ddof=1) * 30 ** -0.2, grid[-1]
        assert len(grid) == 100 and last["x"] == y[-1]
        assert last["density"] == pytest.approx(np.exp(-0.5 * ((y[-1] - y) / h) ** 2).sum() / (30 * h * np.sqrt(2 * np.pi)))


def test_large_tables_are_dealt_out_in_more_tasks(spark):
    table = spark.range(1000)
    assert [spread_by_key(table, "id", rows_per_task=n).rdd.getNumPartitions() for n in (10, 100)] == [100, 10]
    assert spread_by_key(table, "id") is table


def test_decisions_of_many_series_are_dealt_out_in_more_tasks(spark, small_root, monkeypatch):
    lines = Tables(spark, small_root).rate_history.count()
    before = rates.rate_decisions_effective(spark, small_root).collect()
    monkeypatch.setattr(rates, "spread_by_key", partial(spread_by_key, rows_per_task=100))
    after = rates.rate_decisions_effective(spark, small_root)
    assert after.rdd.getNumPartitions() == lines // 100 > 4
    assert sorted(map(str, after.collect())) == sorted(map(str, before))


def test_forecasts_of_a_series_are_fitted_together(monkeypatch):
    past, target = np.random.default_rng(7).normal(size=(2, 120, 2))
    sizes = np.arange(36, 120)
    alone = [studies.fit_and_predict(past[:n], target[:n, 0], past[n]) for n in sizes]
    monkeypatch.setattr(studies, "fit_and_predict", None)
    assert np.allclose(studies.growing_fits(past, target[:, 0], sizes, past[sizes]), alone, rtol=0, atol=1e-10)
