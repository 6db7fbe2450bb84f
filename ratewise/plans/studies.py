"""Studies of policy rate and inflation: how they move together, and how far one month foretells the next."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.correlation import cross_correlation, pearson
from ..sources.tables import Tables
from . import indicators, warehouse

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORECAST_SCHEMA = "series_id bigint, month date, train_months bigint, prediction double, actual double, naive double"


def rate_inflation_study(spark: SparkSession, root: str, max_lag: int = 24) -> DataFrame:
    """Correlation of each series' monthly rate with inflation, and the lag where it is strongest.

    A positive lag means that the rate follows inflation.  Among equally
    strong lags the one nearest to zero counts, and of two such the negative.
    """
    monthly = warehouse.materialise(indicators.monthly_indicators(Tables(spark, root), text_month=False))
    same_month = pearson(monthly, ["series_id"], "selic_acumulada_mes", "ipca_mes")
    lags = cross_correlation(monthly, ["series_id"], "periodo_mes", "selic_acumulada_mes", "ipca_mes", max_lag)
    strength = F.struct(F.abs("ccf"), -F.abs("lag"), -F.col("lag"))
    peaks = lags.groupBy("series_id").agg(F.max_by(F.struct("lag", "ccf", "band"), strength).alias("peak"))
    return same_month.join(peaks, "series_id", "left").select(
        "series_id", "n", "r", "p_value", F.col("peak.lag").alias("peak_lag"), F.col("peak.ccf").alias("peak_ccf"),
        (F.abs("peak.ccf") > F.col("peak.band")).alias("beyond_band"),
        F.when(F.col("r").isNotNull(), F.format_string("corr = %.2f  pval = %.2e", "r", "p_value")).alias("label"))


def highlights(monthly: DataFrame) -> DataFrame:
    """Highest and lowest month, yearly change and yearly fluctuation of each series' rate and inflation.

    Each series and year is one group of at most twelve months; change and
    volatility need all twelve.  Amounts that differ by less than 1e-9 from
    the extreme tie with it, and the earliest period counts.
    """
    measures = F.inline(F.array(F.struct(F.lit("rate").alias("measure"), F.col("selic_acumulada_mes").alias("v")),
                                F.struct(F.lit("inflation").alias("measure"), F.col("ipca_mes").alias("v"))))
    months = monthly.select("series_id", "periodo_mes", measures).where("v is not null")
    month, year = F.month("periodo_mes"), F.year("periodo_mes").cast("string")
    figure = lambda name, period, amount: F.struct(F.lit(name).alias("figure"), period.alias("period"), amount.alias("amount"))
    years = months.groupBy("series_id", "measure", year.alias("year")).agg(
        F.collect_list(figure("value", F.date_format("periodo_mes", "yyyy-MM"), F.col("v"))).alias("values"),
        F.max(F.when(month == 1, F.col("v"))).alias("first"), F.max(F.when(month == 12, F.col("v"))).alias("last"),
        F.stddev_samp("v").alias("deviation"))
    whole = F.size("values") == 12
    change = F.when(whole, F.try_divide(F.col("last") - F.col("first"), F.col("first")) * 100)
    figures = years.select("series_id", "measure", F.inline(F.concat("values", F.array(
        figure("change", F.col("year"), change), figure("volatility", F.col("year"), F.when(whole, F.col("deviation"))))))).where("amount is not null")
    extreme = Window.partitionBy("series_id", "measure", "figure")
    sides = F.inline(F.array(F.struct(F.lit("highest").alias("extreme"), F.col("high").alias("most")),
                             F.struct(F.lit("lowest").alias("extreme"), F.col("low").alias("most"))))
    placed = figures.withColumns({"high": F.max("amount").over(extreme), "low": F.min("amount").over(extreme)}).select("*", sides)
    found = placed.where(F.abs(F.col("amount") - F.col("most")) < 1e-9).groupBy("series_id", "measure", "figure", "extreme").agg(
        F.min("period").alias("period"), F.first("most").alias("amount"))
    label = F.when(F.col("figure") == "change", F.format_string("%.0f", F.bround("amount", 0))).otherwise(F.format_string("%.2f", F.bround("amount", 2)))
    return found.withColumn("label", label)


def series_highlights(spark: SparkSession, root: str) -> DataFrame:
    """Which years changed and fluctuated most and least, and which months were highest and lowest."""
    return highlights(indicators.monthly_indicators(Tables(spark, root), text_month=False))


def fit_and_predict(past: np.ndarray, target: np.ndarray, now: np.ndarray) -> float | None:
    """Least-squares prediction from two regressors and a constant; null where the fit is not unique."""
    centre = past.mean(axis=0)
    scale = np.ptp(past, axis=0)
    if not (scale > 0).all():
        return None
    slopes, _, rank, _ = np.linalg.lstsq((past - centre) / scale, target - target.mean(), rcond=1e-10)
    return float(target.mean() + (now - centre) / scale @ slopes) if rank == 2 else None


def growing_fits(past: np.ndarray, target: np.ndarray, sizes: np.ndarray, now: np.ndarray) -> list[float | None]:
    """``fit_and_predict`` from the first ``sizes[i]`` rows for each row ``i`` of ``now``.

    Running sums give all fits at once.  Where they may lose digits, because
    the regressors hardly vary or nearly depend on each other, the fit is done
    on its own rows.
    """
    centre, scale, level = past.mean(axis=0), np.ptp(past, axis=0), target.mean()
    (a, b), y = ((past - centre) / np.where(scale > 0, scale, 1.0)).T, target - level
    ma, mb, my, aa, bb, ab, ay, by = (np.cumsum(v)[sizes - 1] / sizes for v in (a, b, y, a * a, b * b, a * b, a * y, b * y))
    va, vb, vab, vay, vby = aa - ma * ma, bb - mb * mb, ab - ma * mb, ay - ma * my, by - mb * my
    det = va * vb - vab * vab
    safe = (va > 1e-4 * aa) & (vb > 1e-4 * bb) & (det > 1e-4 * va * vb)
    na, nb = ((now - centre) / np.where(scale > 0, scale, 1.0)).T
    found = level + my + ((vay * vb - vby * vab) * (na - ma) + (vby * va - vay * vab) * (nb - mb)) / np.where(safe, det, 1.0)
    return [float(f) if ok else fit_and_predict(past[:n], target[:n], x) for f, ok, n, x in zip(found, safe, sizes, now)]


def forecast_series(rows: pd.DataFrame, least_months: int) -> pd.DataFrame:
    """Forecast each month of one series from the months before it."""
    at = np.array([d.year * 12 + d.month - 1 for d in rows["periodo_mes"]])
    start = at.min()
    values = np.full((at.max() - start + 2, 2), np.nan)
    values[at - start] = rows[["ipca_mes", "selic_acumulada_mes"]].to_numpy(dtype=float)
    before = np.vstack([[np.nan, np.nan], values[:-1]])
    known = ~np.isnan(before).any(axis=1)
    usable = np.flatnonzero(known & ~np.isnan(values[:, 0]))
    months = np.flatnonzero(known)
    sizes = np.searchsorted(usable, months)
    months, sizes = months[sizes >= max(least_months, 1)], sizes[sizes >= max(least_months, 1)]
    predictions = growing_fits(before[usable], values[usable, 0], sizes, before[months]) if len(months) else []
    dates = (start + months - 1970 * 12).astype("datetime64[M]").astype("datetime64[D]").astype(object)
    return pd.DataFrame({
        "series_id": rows["series_id"].iloc[0], "month": dates, "train_months": sizes,
        "prediction": pd.Series(predictions, dtype=object), "actual": [None if np.isnan(v) else v for v in values[months, 0]],
        "naive": before[months, 0]})


def inflation_forecast_backtest(spark: SparkSession, root: str, least_months: int = 36) -> DataFrame:
    """Next month's inflation forecast from last month's inflation and rate, for every past month.

    The model is fitted anew for each month on all earlier months of the
    series; ``naive`` repeats last month's inflation.  A month needs
    ``least_months`` earlier ones to be forecast.
    """
    monthly = indicators.monthly_indicators(Tables(spark, root), text_month=False).select(
        "series_id", "periodo_mes", "ipca_mes", "selic_acumulada_mes")
    return monthly.groupBy("series_id").applyInPandas(lambda rows: forecast_series(rows, least_months), FORECAST_SCHEMA)
