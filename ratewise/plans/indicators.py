"""Indicators: compounded rates beside the paired price index's inflation.

Each rate series names its price index; the monthly join is an equi-join on
``(index_id, periodo_mes)`` and the annual one on ``(index_id, ano)``, both
aggregated before joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import decade, month_text
from ..operators.correlation import cross_correlation, false_discovery_rates, linear_fit, pearson, polynomial_fit
from ..sources.tables import Tables
from . import prices, rates

MONTHLY_COLUMNS = ["series_id", "periodo_mes", "mes", "ano", "decada",
                   "meta_acumulada_mes", "selic_acumulada_mes", "ipca_mes"]
PRICE_COLUMNS = ["index_id", "periodo_mes", "mes", "ano", "decada", "ipca_mes"]


def _pairing(rate_series: DataFrame) -> DataFrame:
    return (rate_series.where(F.col("price_index_id").isNotNull())
            .select("series_id", F.col("price_index_id").alias("index_id")))


def indicators_monthly_frame(monthly_rates: DataFrame, monthly_prices: DataFrame,
                             rate_series: DataFrame, text_month: bool = True) -> DataFrame:
    return _beside_prices(monthly_rates.join(_pairing(rate_series), "series_id"), monthly_prices, text_month)


def _beside_prices(r: DataFrame, monthly_prices: DataFrame, text_month: bool) -> DataFrame:
    """Monthly rates that carry their ``index_id`` beside that index's inflation."""
    j = r.join(monthly_prices.select(*PRICE_COLUMNS), ["index_id", "periodo_mes"])
    period = month_text("periodo_mes") if text_month else F.col("periodo_mes")
    return j.select("series_id", period.alias("periodo_mes"), "mes", "ano", "decada",
                    "meta_acumulada_mes", "selic_acumulada_mes", "ipca_mes")


def indicators_annual_frame(annual_rates: DataFrame, annual_prices: DataFrame,
                            rate_series: DataFrame) -> DataFrame:
    r = annual_rates.join(_pairing(rate_series), "series_id")
    p = annual_prices.select("index_id", "ano", "ipca_acumulado_ano")
    return r.join(p, ["index_id", "ano"]).select(
        "series_id", "ano", decade("ano").alias("decada"), "meta_acumulada_ano",
        "selic_acumulada_ano", "ipca_acumulado_ano")


def indicators_from_factors(monthly_factors: DataFrame, monthly_prices: DataFrame, text_month: bool = True) -> DataFrame:
    # The factors know their series' price index already, so the series need no second join.
    mrates = rates.monthly_compounding_frame(monthly_factors, "price_index_id").withColumnRenamed("price_index_id", "index_id")
    return _beside_prices(mrates, monthly_prices, text_month)


def monthly_indicators(t: Tables, text_month: bool = True) -> DataFrame:
    return indicators_from_factors(rates.monthly_factors(t), prices.monthly_prices(t), text_month)


def annual_indicators(t: Tables) -> DataFrame:
    arates = rates.annual_compounding_frame(rates.monthly_factors(t))
    aprices = prices.price_annual_frame(prices.monthly_prices(t))
    return indicators_annual_frame(arates, aprices, t.rate_series)


# ---------------------------------------------------------------- queries

def indicators_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per rate series and closed month: compounded rates and paired inflation."""
    return monthly_indicators(Tables(spark, root))


def indicators_annual(spark: SparkSession, root: str) -> DataFrame:
    """Per rate series and closed year: compounded rates and paired annual inflation."""
    return annual_indicators(Tables(spark, root))


def indicators_period_slice(spark: SparkSession, root: str, series: list[int] | None = None,
                            first_month: str | None = None, last_month: str | None = None,
                            month: int | None = None) -> DataFrame:
    """Monthly indicators for chosen series, an inclusive month range and optional month.

    A bound that is not given leaves the range open on that side.
    """
    d = monthly_indicators(Tables(spark, root), text_month=False)
    if first_month is not None:
        d = d.where(F.col("periodo_mes") >= F.to_date(F.lit(first_month + "-01")))
    if last_month is not None:
        d = d.where(F.col("periodo_mes") <= F.to_date(F.lit(last_month + "-01")))
    if series is not None:
        d = d.where(F.col("series_id").isin(list(series)))
    if month is not None:
        d = d.where(F.month("periodo_mes") == month)
    return d.select("series_id", month_text("periodo_mes").alias("periodo_mes"), *MONTHLY_COLUMNS[2:])


def real_interest_rate_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Realised monthly rate deflated by the paired monthly inflation, and the spread."""
    d = monthly_indicators(Tables(spark, root))
    real = F.try_divide(1.0 + F.col("selic_acumulada_mes") / 100.0,
                        F.nullif(1.0 + F.col("ipca_mes") / 100.0, F.lit(0.0)))
    return d.select("series_id", "periodo_mes", ((real - 1.0) * 100.0).alias("real_mes"),
                    (F.col("meta_acumulada_mes") - F.col("selic_acumulada_mes")).alias("spread_mes"))


def decade_mean_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Mean annual compounded rates and inflation per series and decade."""
    d = annual_indicators(Tables(spark, root))
    return d.groupBy("series_id", "decada").agg(
        F.count(F.lit(1)).alias("years"), F.avg("selic_acumulada_ano").alias("mean_selic"),
        F.avg("meta_acumulada_ano").alias("mean_meta"), F.avg("ipca_acumulado_ano").alias("mean_ipca"))


def pearson_rate_inflation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of compounded monthly rate and monthly inflation per series."""
    d = monthly_indicators(Tables(spark, root))
    return pearson(d, ["series_id"], "selic_acumulada_mes", "ipca_mes")


def lagged_correlation(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Correlation between the rate ``k`` rows ahead and current inflation."""
    d = monthly_indicators(Tables(spark, root), text_month=False)
    w = Window.partitionBy("series_id").orderBy("periodo_mes")
    ahead = F.lead("selic_acumulada_mes", k).over(w) if k >= 0 else F.lag("selic_acumulada_mes", -k).over(w)
    d = d.withColumn("_x", ahead)
    return pearson(d, ["series_id"], "_x", "ipca_mes").select(
        "series_id", F.lit(k).cast("int").alias("k"), "n", "r", "p_value")


def regression_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of monthly inflation on compounded monthly rate."""
    d = monthly_indicators(Tables(spark, root))
    return linear_fit(d, ["series_id"], "selic_acumulada_mes", "ipca_mes")


def regression_curve(spark: SparkSession, root: str, order: int = 2) -> DataFrame:
    """Least-squares polynomial of monthly inflation over the compounded monthly rate."""
    d = monthly_indicators(Tables(spark, root))
    return polynomial_fit(d, ["series_id"], "selic_acumulada_mes", "ipca_mes", order)


def correlation_discoveries(spark: SparkSession, root: str, level: float = 0.05) -> DataFrame:
    """Correlations of rate and inflation that stay significant although every series is tested."""
    owners = Tables(spark, root).rate_series.select("series_id", "economy")
    tests = false_discovery_rates(pearson_rate_inflation(spark, root), "p_value", ["series_id"], level)
    return tests.join(owners, "series_id").select("series_id", "economy", "n", "r", "p_value", "adjusted_p", "discovery")


def ccf_rate_inflation(spark: SparkSession, root: str, max_lag: int = 24) -> DataFrame:
    """Cross-correlation of monthly rate and inflation at lags -24..24."""
    d = monthly_indicators(Tables(spark, root), text_month=False)
    return cross_correlation(d, ["series_id"], "periodo_mes", "selic_acumulada_mes", "ipca_mes", max_lag)
