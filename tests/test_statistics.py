"""Trends, unit-root tests, polynomial fits and adjusted p-values on series invented for the tests."""

import datetime as dt
import math

import numpy as np
import pytest

from ratewise.operators import correlation

SERIES = "k string, t int, v double"


def series(spark, **values):
    return spark.createDataFrame([(k, t, float(v)) for k, vs in values.items() for t, v in enumerate(vs)], SERIES)


def plain_trend(x, y):
    """The definition written out, point by point."""
    n, robust = len(x), [1.0] * len(x)
    for turn in range(4):
        fitted = []
        for i in range(n):
            near = sorted(range(n), key=lambda j: (abs(x[j] - x[i]), x[j]))[:2 * n // 3]
            h = max(abs(x[j] - x[i]) for j in near)
            w = {j: robust[j] * (1 - (abs(x[j] - x[i]) / h) ** 3) ** 3 for j in near}
            w = {j: v for j, v in w.items() if v > 0}
            if len({x[j] for j in w}) < 2:
                fitted.append(sum(w[j] * y[j] for j in w) / sum(w.values()) if w else y[i])
                continue
            slope, base = np.polyfit([x[j] - x[i] for j in w], [y[j] for j in w], 1, w=[math.sqrt(v) for v in w.values()])
            fitted.append(base)
        e = [a - b for a, b in zip(y, fitted)]
        s = float(np.median(np.abs(e)))
        if s < 1e-13:
            break
        robust = [(1 - (v / 6 / s) ** 2) ** 2 if abs(v) < 6 * s else 0.0 for v in e]
    return fitted


def test_polynomials_give_their_coefficients_back(spark):
    rows = [("parabola", x, x * x + 1.0) for x in range(4)] + [("two", 1.0, 2.0), ("two", 1.0 + 1e-12, 2.0), ("two", 5.0, 3.0), ("two", None, 3.0)]
    rows += [("far", 1000 + x / 10, 2 - 3 * (x / 10) + (x / 10) ** 2) for x in range(50)] + [("one", 1.0, 1.0)]
    df = spark.createDataFrame([(k, None if x is None else float(x), y) for k, x, y in rows], "k string, x double, y double")
    got = {r.k: r for r in correlation.polynomial_fit(df, ["k"], "x", "y", 2).collect()}
    assert got["parabola"].coefficients == pytest.approx([1, 0, 1], abs=1e-9) and got["parabola"].n == 4
    assert got["two"].coefficients is None and got["two"].n == 3 and got["one"].coefficients is None
    assert np.polynomial.polynomial.polyval(1002.0, got["far"].coefficients) == pytest.approx(0, abs=1e-6)
    lines = {r.k: r for r in correlation.linear_fit(df, ["k"], "x", "y").collect()}
    for r in correlation.polynomial_fit(df, ["k"], "x", "y", 1).collect():
        assert r.coefficients is None or r.coefficients == pytest.approx([lines[r.k].intercept, lines[r.k].slope], rel=1e-6)
    for order in (0, 1.5, True):
        with pytest.raises(ValueError):
            correlation.polynomial_fit(df, ["k"], "x", "y", order)


@pytest.mark.parametrize("block", [2, 100_000])
def test_adjusted_p_values(spark, block):
    adjusted = lambda ps: [(r.p, r.adjusted_p, r.discovery) for r in correlation.false_discovery_rates(
        spark.createDataFrame(list(enumerate(ps)), "k int, p double"), "p", ["k"], block=block).orderBy("k").collect()]
    assert adjusted([0.01, 0.02, 0.03, 0.5, None]) == [(0.01, 0.04, True), (0.02, 0.04, True), (0.03, 0.04, True), (0.5, 0.5, False)]
    ps = [round(float(p), 2) for p in np.random.default_rng(2).random(60) ** 3]
    order = sorted(ps)
    plain = {p: min(1, *(60 * q / (j + 1) for j, q in enumerate(order) if j >= order.index(p))) for p in ps}
    assert [a for _, a, _ in adjusted(ps)] == pytest.approx([plain[p] for p in ps])
    assert adjusted([None]) == []
