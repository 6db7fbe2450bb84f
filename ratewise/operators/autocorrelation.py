"""Autocorrelation and partial autocorrelation of many series, as array expressions on the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v)


def _bound(value: Column, body) -> Column:
    """``body`` of a value that is worked out once, however often it is used there."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _correlations(df: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
    """``keys, n, r``: each series' autocorrelations from lag 0 on, as an array.

    Positions count the non-null values in order.  A series is one array,
    bounded by its own length.  Constant series and single values have no
    autocorrelation and give no row.
    """
    pair = F.struct(F.col(order), F.col(value).cast("double").alias("v"))
    series = (df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(value).cast("double")).alias("mean"), F.min(value).alias("low"), F.max(value).alias("high"),
        F.sort_array(F.collect_list(pair)).alias("pairs")).where((F.col("n") > 1) & (F.col("low") < F.col("high"))))
    centred = series.withColumn("d", F.transform("pairs", lambda p: p["v"] - F.col("mean")))
    last = F.least(F.ceil(10 * F.log10("n")), F.col("n") - 1).cast("int")
    size = F.col("n").cast("int")
    products = F.transform(F.sequence(F.lit(0), last), lambda k: _total(F.zip_with(
        F.slice("d", F.lit(1), size - k), F.slice("d", k + 1, size - k), lambda a, b: a * b)))
    # The sum at lag 0 divides the others; it leaves through a generator so that it is not worked out again for each.
    summed = centred.select(*keys, "n", F.inline(F.array(F.struct(products.alias("s")))))
    return summed.select(*keys, "n", F.transform("s", lambda s: s / F.get("s", F.lit(0))).alias("r"))


def acf(df: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
    """``keys, lag, acf, band`` up to lag 10 log10(n); the band widens with the correlations before it."""
    lags = _correlations(df, keys, order, value).select(*keys, "n", F.posexplode("r").alias("lag", "acf"))
    before = Window.partitionBy(*keys).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    # Lag 0 is always 1 and no part of the sum.
    squares = F.sum(F.col("acf") * F.col("acf")).over(before) - 1
    band = F.when(F.col("lag") > 0, 1.96 * F.sqrt((1 + 2 * F.greatest(squares, F.lit(0.0))) / F.col("n")))
    return lags.select(*keys, "lag", "acf", band.alias("band"))


def pacf(df: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
    """``keys, lag, pacf, band``, by the Durbin-Levinson recursion as a fold over the lags.

    ``phi`` holds the coefficients of the last order; each order changes them
    by their own reverse, times the new last coefficient.
    """
    def longer(state: Column, k: Column) -> Column:
        phi, r = state["phi"], F.col("r")
        along = _total(F.zip_with(phi, F.reverse(F.slice(r, F.lit(2), k - 1)), lambda p, c: p * c))
        ahead = _total(F.zip_with(phi, F.slice(r, F.lit(2), k - 1), lambda p, c: p * c))
        newest = F.try_divide(F.get(r, k) - along, 1 - ahead)
        return _bound(newest, lambda new: F.struct(
            F.concat(F.zip_with(phi, F.reverse(phi), lambda p, q: p - new * q), F.array(new)).alias("phi"),
            F.concat(state["found"], F.array(new)).alias("found")))

    none = F.array().cast("array<double>")
    start = F.struct(none.alias("phi"), F.array(F.lit(1.0)).alias("found"))
    folded = F.aggregate(F.sequence(F.lit(1), F.size("r") - 1), start, longer, lambda state: state["found"])
    lags = _correlations(df, keys, order, value).select(*keys, "n", F.posexplode(folded).alias("lag", "pacf"))
    return lags.select(*keys, "lag", "pacf", F.when(F.col("lag") > 0, 1.96 / F.sqrt(F.col("n").cast("double"))).alias("band"))
