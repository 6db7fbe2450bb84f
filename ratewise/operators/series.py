"""Ordered per-series operators built on window functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _w(keys, order):
    order_cols = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*order_cols)


def full_window_stats(df: DataFrame, keys: list[str], order, value: str, n: int,
                      mean_name: str = "rolling_mean", std_name: str = "rolling_std") -> DataFrame:
    """Moving mean and sample deviation over this row and the ``n - 1`` before.

    Both are null unless the frame holds ``n`` rows, all with a value.
    """
    f = _w(keys, order).rowsBetween(1 - n, 0)
    full = F.count(value).over(f) == n
    return df.withColumns({
        mean_name: F.when(full, F.avg(value).over(f)),
        std_name: F.when(full, F.stddev_samp(value).over(f)),
    })


def first_difference(df: DataFrame, keys: list[str], order, value: str,
                     name: str = "diff") -> DataFrame:
    """``x[t] - x[t-1]`` by row position; null on the first row."""
    return df.withColumn(name, F.col(value) - F.lag(value).over(_w(keys, order)))


def shift(df: DataFrame, keys: list[str], order, value: str, k: int, name: str) -> DataFrame:
    """Value ``k`` rows earlier (k > 0) or later (k < 0)."""
    w = _w(keys, order)
    col = F.lag(value, k).over(w) if k >= 0 else F.lead(value, -k).over(w)
    return df.withColumn(name, col)


def trailing_product_pct(df: DataFrame, keys: list[str], order, pct: str, n: int, name: str) -> DataFrame:
    """Compound ``n`` trailing percentages: (prod(1 + x/100) - 1) x 100.

    Null until the frame holds ``n`` rows, or when any of them is null.
    """
    f = _w(keys, order).rowsBetween(1 - n, 0)
    full = (F.count(F.lit(1)).over(f) == n) & (F.count(pct).over(f) == n)
    growth = F.product(F.lit(1.0) + F.col(pct) / 100.0).over(f)
    return df.withColumn(name, F.when(full, (growth - 1.0) * 100.0))
