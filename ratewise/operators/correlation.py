"""Correlation, regression and cross-correlation between paired series."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.special import pearson_p_value
from .warehouse import dense_ids


def pearson(df: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Sample correlation and two-sided p-value over complete pairs per key."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    g = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp(x, y).alias("_c"),
        F.stddev_samp(x).alias("_sx"), F.stddev_samp(y).alias("_sy"))
    ok = (F.col("n") >= 3) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    r = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0),
                                                  F.col("_c") / (F.col("_sx") * F.col("_sy")))))
    g = g.withColumn("r", r)
    return g.select(*keys, "n", "r", F.when(ok, pearson_p_value("r", "n")).alias("p_value"))


def linear_fit(df: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Least-squares slope and intercept of y on x per key."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    g = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp(x, y).alias("_c"),
        F.var_samp(x).alias("_vx"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"))
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.when(ok, F.col("_c") / F.col("_vx"))
    return g.select(*keys, "n", slope.alias("slope"),
                    F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"))


def polynomial_fit(df: DataFrame, keys: list[str], x: str, y: str, order: int, same: float = 1e-9) -> DataFrame:
    """Least-squares polynomial of y in x per key: ``keys, n, coefficients``, the constant first.

    Rows are summed up to powers of x, which merge across tasks; only one
    short system per key is solved in Python.  x is first moved and scaled to
    -1..1 within its key, where high powers keep their digits.  Coefficients
    are null where x has fewer than ``order + 1`` distinct values; values
    closer than ``same`` to the next count as one.
    """
    if isinstance(order, bool) or not isinstance(order, int) or order < 1:
        raise ValueError("order must be a whole number from 1")
    key = Window.partitionBy(*keys)
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *keys, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    low, high = F.min("_x").over(key), F.max("_x").over(key)
    placed = pairs.withColumns({"_middle": (low + high) / 2, "_half": (high - low) / 2,
                                "_step": F.col("_x") - F.lag("_x").over(key.orderBy("_x"))})
    placed = placed.withColumn("_t", F.when(F.col("_half") > 0, (F.col("_x") - F.col("_middle")) / F.col("_half")).otherwise(0.0))
    power = lambda k: F.pow("_t", F.lit(float(k)))
    sums = placed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_step").isNull() | (F.col("_step") >= same)).alias("_values"),
        F.first("_middle").alias("_middle"), F.first("_half").alias("_half"),
        F.array(*[F.sum(power(k)) for k in range(2 * order + 1)]).alias("_powers"),
        F.array(*[F.sum(power(k) * F.col("_y")) for k in range(order + 1)]).alias("_products"))

    @F.pandas_udf("array<double>")
    def solve(powers: pd.Series, products: pd.Series, middle: pd.Series, half: pd.Series) -> pd.Series:
        place = np.add.outer(np.arange(order + 1), np.arange(order + 1))
        found = []
        for p, b, m, h in zip(powers, products, middle, half):
            scaled = np.linalg.lstsq(np.asarray(p)[place], np.asarray(b), rcond=None)[0]
            fit = np.polynomial.Polynomial(scaled, domain=[m - h, m + h], window=[-1, 1]).convert().coef
            found.append(np.pad(fit, (0, order + 1 - len(fit))).tolist())
        return pd.Series(found)

    # Only series with a unique polynomial reach the solver.
    unique = sums.where(F.col("_values") > order).select(*keys, "n", solve("_powers", "_products", "_middle", "_half").alias("coefficients"))
    return unique.unionByName(sums.where(F.col("_values") <= order).select(*keys, "n", F.lit(None).cast("array<double>").alias("coefficients")))


def false_discovery_rates(df: DataFrame, p: str, ties: list[str], level: float = 0.05, block: int = 100_000) -> DataFrame:
    """Adjust p-values for the number of tests (Benjamini and Hochberg): adds ``adjusted_p`` and ``discovery``.

    Rows without a p-value are left out.  Every row needs its rank among all
    and the least value behind it.  Rows are numbered range by range, and the
    least values of whole blocks are passed on, so no task holds all rows.
    """
    ranked = dense_ids(df.where(F.col(p).isNotNull()), [p, *ties], "_rank", 0)
    tests = ranked.count()
    own = ranked.withColumns({"_raw": F.lit(tests) * F.col(p) / F.col("_rank"), "_block": F.floor(F.col("_rank") / block)})
    # One row per block of many tests.
    blocks = own.groupBy("_block").agg(F.min("_raw").alias("_least")).withColumn(
        "_behind", F.min("_least").over(Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)))
    within = F.min("_raw").over(Window.partitionBy("_block").orderBy(F.desc("_rank")))
    adjusted = own.withColumn("_within", within).join(F.broadcast(blocks.select("_block", "_behind")), "_block").withColumn(
        "adjusted_p", F.least(F.lit(1.0), "_within", "_behind"))
    return adjusted.withColumn("discovery", F.col("adjusted_p") <= level).drop("_rank", "_raw", "_block", "_within", "_behind")


def cross_correlation(df: DataFrame, keys: list[str], order: str, x: str, y: str,
                      max_lag: int = 24) -> DataFrame:
    """c[k] = sum (x[t+k] - mx)(y[t] - my) / (n sx sy), population moments, |k| < n.

    One window pass computes all lagged products as columns (``lead``/``lag``
    by fixed offsets), one aggregation sums them, and the sums are unpivoted
    to one row per lag.  No per-lag rows or self-joins are produced.
    """
    part = Window.partitionBy(*keys)
    w = part.orderBy(order)
    d = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*keys, order, x, y)
    d = d.withColumns({"_dx": F.col(x) - F.avg(x).over(part), "_dy": F.col(y) - F.avg(y).over(part)})
    lags = list(range(-max_lag, max_lag + 1))
    prods = {}
    for k in lags:
        shifted = F.lead("_dx", k).over(w) if k > 0 else (F.lag("_dx", -k).over(w) if k < 0 else F.col("_dx"))
        prods[f"_p{k + max_lag}"] = shifted * F.col("_dy")
    d = d.withColumns(prods)
    g = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_pop(x).alias("_sx"), F.stddev_pop(y).alias("_sy"),
        *[F.sum(c).alias(c) for c in prods])
    g = g.where((F.col("_sx") > 0) & (F.col("_sy") > 0))
    stacked = F.explode(F.array(*[
        F.struct(F.lit(k).alias("lag"), F.col(f"_p{k + max_lag}").alias("s")) for k in lags]))
    out = g.select(*keys, "n", "_sx", "_sy", stacked.alias("_l"))
    out = out.select(*keys, "n", "_sx", "_sy", "_l.lag", "_l.s").where(F.abs("lag") < F.col("n"))
    return out.select(*keys, F.col("lag").cast("int").alias("lag"),
                      (F.coalesce("s", F.lit(0.0)) / (F.col("n") * F.col("_sx") * F.col("_sy"))).alias("ccf"),
                      (1.96 / F.sqrt(F.col("n").cast("double"))).alias("band"))
