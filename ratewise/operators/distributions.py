"""Distribution summaries of a value per group, one result table per group.

Groups here are one series (or one series and calendar month), so the
number of values per group is bounded by the series' months.  Quantiles that
depend on the group's size use the group's sorted value array; per-value
work (binning, ranking) stays row-wise.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.special import normal_ppf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Grid points times values that a density is computed for at once.
GRID_CELLS = 1 << 19


def sorted_values(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``(keys, vals, n)``: each group's non-null values, ascending."""
    return (df.where(F.col(value).isNotNull()).groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.col(value).cast("double"))).alias("vals"))
            .withColumn("n", F.size("vals")))


def interp_quantile(vals: Column, n: Column, p) -> Column:
    """Linear interpolation between order statistics at position p x (n - 1)."""
    pos = (n - 1) * (p if isinstance(p, Column) else F.lit(float(p)))
    lo = F.floor(pos).cast("int")
    hi = F.least(lo + 1, n - 1)
    frac = pos - lo
    a, b = F.get(vals, lo), F.get(vals, hi)
    return a + frac * (b - a)


def describe(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    return (df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"), F.min(value).alias("min"),
        F.percentile(F.col(value), probs).alias("_q"), F.max(value).alias("max"))
        .select(*keys, "n", "mean", F.when(F.col("n") > 1, F.col("std")).alias("std"), "min",
                F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p75"), "max"))


def box_summary(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers reaching the farthest values inside, outliers."""
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    v = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("v"))
    v = v.withColumn("_q", F.percentile(F.col("v"), probs).over(Window.partitionBy(*keys)))
    v = v.withColumns({"q1": F.col("_q")[0], "median": F.col("_q")[1], "q3": F.col("_q")[2]})
    lo_fence = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi_fence = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    g = v.groupBy(*keys).agg(
        F.count("v").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("whisker_high"),
        F.count_if((F.col("v") < lo_fence) | (F.col("v") > hi_fence)).alias("outliers"))
    return g


def letter_values(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Tail quantiles 2^-(d+1) and 1 - 2^-(d+1) for d = 1 .. max(1, floor(log2 n) - 3)."""
    s = sorted_values(df, keys, value)
    depth_max = F.greatest(F.lit(1), (F.floor(F.log2(F.col("n"))) - 3).cast("int"))
    s = s.withColumn("depth", F.explode(F.sequence(F.lit(1), depth_max)))
    p = F.pow(F.lit(2.0), -(F.col("depth") + 1))
    return s.select(*keys, F.col("depth").cast("int").alias("depth"), p.alias("p"),
                    interp_quantile(F.col("vals"), F.col("n"), p).alias("lower"),
                    interp_quantile(F.col("vals"), F.col("n"), 1.0 - p).alias("upper"))


def kernel_density(df: DataFrame, keys: list[str], value: str, points: int = 200,
                   pad_bandwidths: float = 0.0) -> DataFrame:
    """Gaussian KDE with bandwidth s x n^(-1/5) on ``points`` equally spaced x.

    The grid runs from min - pad x h to max + pad x h.  Groups with n < 2 or
    zero deviation give no rows.
    """
    return density_from_sorted(sorted_values(df, keys, value), keys, points, pad_bandwidths)


def _density_grids(batches, points: int, pad: float):
    """Replace ``vals`` of each Arrow row by its ``grid`` of points; groups of equal size are computed together."""
    for batch in batches:
        vals = batch.column("vals")
        flat, first = vals.values.to_numpy(zero_copy_only=False), vals.offsets.to_numpy()
        sizes, others = np.diff(first), batch.drop_columns(["vals"])
        for n in np.unique(sizes[sizes > 1]):
            same, step = np.flatnonzero(sizes == n), max(1, GRID_CELLS // (points * int(n)))
            for at in range(0, len(same), step):
                rows = same[at:at + step]
                y = flat[first[rows][:, None] + np.arange(n)]
                varied = y[:, 0] != y[:, -1]
                rows, y = rows[varied], y[varied]
                if not len(rows):
                    continue
                h = y.std(axis=1, ddof=1) * float(n) ** -0.2
                x = np.linspace(y[:, 0] - pad * h, y[:, -1] + pad * h, points, axis=1)
                z = (x[:, :, None] - y[:, None, :]) / h[:, None, None]
                z *= -0.5 * z
                density = np.exp(z, out=z).sum(axis=2) / (n * h * math.sqrt(2 * math.pi))[:, None]
                point = np.tile(np.arange(points, dtype=np.int32), len(rows))
                grid = pa.StructArray.from_arrays([pa.array(point), pa.array(x.ravel()), pa.array(density.ravel())],
                                                  ["point", "x", "density"])
                ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * points)
                yield others.take(pa.array(rows)).append_column("grid", pa.ListArray.from_arrays(ends, grid))


def density_from_sorted(s: DataFrame, keys: list[str], points: int, pad_bandwidths: float = 0.0,
                        extra: list[str] | None = None) -> DataFrame:
    """KDE rows from a ``sorted_values`` frame; ``extra`` columns are carried along.

    Each row already holds its group's sorted values, so the density grid is
    computed with NumPy in ``mapInArrow`` -- no shuffle, and no grid-by-value
    rows in Spark.  A group's grid stays one row until Spark unfolds it.
    """
    extra = extra or []
    src = s.select(*keys, *extra, "vals")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in src.schema.fields if f.name != "vals")
    grids = src.mapInArrow(lambda batches: _density_grids(batches, points, pad_bandwidths),
                           f"{fields}, grid array<struct<point: int, x: double, density: double>>")
    return grids.select(*keys, F.inline("grid"), *extra)


def normal_qq(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Standardised order statistics against normal quantiles of i / (n + 1)."""
    v = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("v"))
    part = Window.partitionBy(*keys)
    v = v.withColumns({
        "i": F.row_number().over(part.orderBy("v")),
        "n": F.count("v").over(part),
        "m": F.avg("v").over(part),
        "sd": F.stddev_pop("v").over(part),
    }).where(F.col("sd") > 0)
    return v.select(*keys, F.col("i").cast("int").alias("i"),
                    normal_ppf(F.col("i") / (F.col("n") + 1)).alias("theoretical"),
                    ((F.col("v") - F.col("m")) / F.col("sd")).alias("sample"))


def histogram(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Equal-width bins; width = min(Freedman-Diaconis, Sturges), empty bins kept."""
    v = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("v"))
    part = Window.partitionBy(*keys)
    v = v.withColumns({
        "_n": F.count("v").over(part), "_min": F.min("v").over(part), "_max": F.max("v").over(part),
        "_q": F.percentile(F.col("v"), F.array(F.lit(0.25), F.lit(0.75))).over(part),
    })
    rng = F.col("_max") - F.col("_min")
    iqr = F.col("_q")[1] - F.col("_q")[0]
    fd = F.when(iqr > 0, 2.0 * iqr * F.pow(F.col("_n").cast("double"), F.lit(-1.0 / 3.0)))
    sturges = rng / (F.log2(F.col("_n").cast("double")) + 1.0)
    width = F.least(F.coalesce(fd, sturges), sturges)
    bins = F.when(width > 0, F.greatest(F.lit(1), F.ceil(rng / width).cast("int"))).otherwise(F.lit(1))
    v = v.withColumn("_bins", bins)
    step = rng / F.col("_bins")

    def edge(b):
        return F.col("_min") + b * step

    guess = F.when(step > 0, F.floor((F.col("v") - F.col("_min")) / step).cast("int")).otherwise(F.lit(0))
    guess = F.least(F.greatest(guess, F.lit(0)), F.col("_bins") - 1)
    fixed = (F.when((guess > 0) & (F.col("v") < edge(guess)), guess - 1)
             .when((guess < F.col("_bins") - 1) & (F.col("v") >= edge(guess + 1)), guess + 1)
             .otherwise(guess))
    v = v.withColumn("bin", fixed)
    counts = v.groupBy(*keys, F.col("bin").alias("_filled")).agg(
        F.count("v").alias("_count"), *[F.first(c).alias(c) for c in ("_min", "_max", "_bins")])
    # The smallest value fills bin 0; every filled bin also gives the empty ones up to the next.
    following = F.coalesce(F.lead("_filled").over(Window.partitionBy(*keys).orderBy("_filled")), F.col("_bins"))
    grid = counts.withColumn("_next", following).withColumn("bin", F.explode(F.sequence("_filled", F.col("_next") - 1)))
    step = (F.col("_max") - F.col("_min")) / F.col("_bins")
    return grid.select(*keys, F.col("bin").cast("int").alias("bin"),
                       (F.col("_min") + F.col("bin") * step).alias("lower"),
                       F.when(F.col("bin") == F.col("_bins") - 1, F.col("_max"))
                       .otherwise(F.col("_min") + (F.col("bin") + 1) * step).alias("upper"),
                       F.when(F.col("bin") == F.col("_filled"), F.col("_count")).otherwise(0).alias("count"))
