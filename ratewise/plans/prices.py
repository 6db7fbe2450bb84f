"""Price indices: sheet ingest and per-index monthly inflation analyses.

After ingest the table is unique on ``(index_id, periodo_mes)`` and comes out
hash-partitioned by ``index_id``, so the per-index windows and groupings
below add no shuffle of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import distributions as dist
from ..operators.series import first_difference, full_window_stats, trailing_product_pct
from ..sources.price_lines import typed_monthly_prices
from ..sources.tables import Tables, spread_by_key

KEYS = ["index_id"]


def price_sheet_ingest_frame(price_sheets: DataFrame, economies: DataFrame) -> DataFrame:
    return typed_monthly_prices(price_sheets, economies)


def monthly_prices(t: Tables) -> DataFrame:
    return price_sheet_ingest_frame(spread_by_key(t.price_sheets, "index_id"), t.economies)


def price_annual_frame(monthly: DataFrame) -> DataFrame:
    """Annual inflation = the last published twelve-month figure of the year."""
    with_12 = F.when(F.col("var_12_meses").isNotNull(), F.col("periodo_mes"))
    return (monthly.groupBy("index_id", "ano").agg(
        F.first("decada").alias("decada"),
        F.max_by("var_12_meses", with_12).alias("ipca_acumulado_ano"),
        F.count(F.lit(1)).alias("months"))
        .select("index_id", "ano", "decada", "ipca_acumulado_ano", "months"))


def first_difference_frame(monthly: DataFrame) -> DataFrame:
    return first_difference(monthly, KEYS, "periodo_mes", "ipca_mes")


def _complete_years(monthly: DataFrame) -> DataFrame:
    """Index-years with twelve non-null monthly values."""
    w = Window.partitionBy("index_id", "ano")
    return monthly.withColumn("_full", F.count("ipca_mes").over(w) == 12).where("_full")


# ---------------------------------------------------------------- queries

def price_sheet_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed monthly rows per price index from report-style sheet lines."""
    return monthly_prices(Tables(spark, root))


def price_annual(spark: SparkSession, root: str) -> DataFrame:
    """Each index's annual inflation: the year's last twelve-month figure."""
    return price_annual_frame(monthly_prices(Tables(spark, root)))


def twelve_month_inflation(spark: SparkSession, root: str) -> DataFrame:
    """Monthly inflation compounded over the trailing twelve rows."""
    m = monthly_prices(Tables(spark, root))
    return trailing_product_pct(m, KEYS, "periodo_mes", "ipca_mes", 12, "infl_12m").select(
        "index_id", "periodo_mes", "ipca_mes", "infl_12m")


def inflation_first_difference(spark: SparkSession, root: str) -> DataFrame:
    """Month-on-month change of monthly inflation, by row position."""
    return first_difference_frame(monthly_prices(Tables(spark, root))).select(
        "index_id", "periodo_mes", "ipca_mes", "diff")


def inflation_rolling_volatility(spark: SparkSession, root: str, n: int = 12) -> DataFrame:
    """Moving ``n``-row mean and sample deviation of monthly inflation."""
    m = monthly_prices(Tables(spark, root))
    return full_window_stats(m, KEYS, "periodo_mes", "ipca_mes", n).select(
        "index_id", "periodo_mes", "rolling_mean", "rolling_std")


def seasonal_min_max(spark: SparkSession, root: str) -> DataFrame:
    """Per index and calendar month: extremes across years and their years."""
    m = monthly_prices(Tables(spark, root)).where(F.col("ipca_mes").isNotNull())
    # Ties resolve to the earliest year: order by value, then by negated year.
    return m.groupBy("index_id", "mes_num").agg(
        F.min("ipca_mes").alias("min_ipca"), F.max("ipca_mes").alias("max_ipca"),
        F.count("ipca_mes").alias("years_seen"),
        F.min_by("ano", F.struct(F.col("ipca_mes"), F.col("ano"))).alias("min_year"),
        F.max_by("ano", F.struct(F.col("ipca_mes"), -F.col("ano"))).alias("max_year"))


def inflation_annual_change(spark: SparkSession, root: str) -> DataFrame:
    """(December - January) / January x 100 within each complete year."""
    m = _complete_years(monthly_prices(Tables(spark, root)))
    g = m.groupBy("index_id", "ano").agg(
        F.max(F.when(F.col("mes_num") == 1, F.col("ipca_mes"))).alias("jan_value"),
        F.max(F.when(F.col("mes_num") == 12, F.col("ipca_mes"))).alias("dec_value"))
    return g.withColumn("annual_change", F.try_divide(
        (F.col("dec_value") - F.col("jan_value")) * 100.0, F.nullif(F.col("jan_value"), F.lit(0.0))))


def inflation_annual_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample deviation of the twelve values of each complete year."""
    m = _complete_years(monthly_prices(Tables(spark, root)))
    return m.groupBy("index_id", "ano").agg(
        F.avg("ipca_mes").alias("annual_mean"), F.stddev_samp("ipca_mes").alias("annual_std"))


def inflation_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max per index."""
    return dist.describe(monthly_prices(Tables(spark, root)), KEYS, "ipca_mes")


def inflation_year_month_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Year-by-month matrix of monthly inflation for complete years."""
    m = _complete_years(monthly_prices(Tables(spark, root)))
    return (m.groupBy("index_id", "ano")
            .pivot("mes_num", list(range(1, 13)))
            .agg(F.first("ipca_mes"))
            .select("index_id", "ano", *[F.col(str(k)).alias(f"m{k:02d}") for k in range(1, 13)]))


def selected_years_transpose(spark: SparkSession, root: str,
                             years: tuple[int, int, int] = (2015, 2020, 2024)) -> DataFrame:
    """Months as rows, three chosen years as columns.

    An index with data in any of the years has all twelve months.
    """
    if len(years) != 3:
        raise ValueError("exactly three years are required")
    t = Tables(spark, root)
    return years_side_by_side(monthly_prices(t), t.price_sheets, t.economies, years)


def years_side_by_side(monthly: DataFrame, sheets: DataFrame, economies: DataFrame, years: tuple[int, int, int]) -> DataFrame:
    m = monthly.where(F.col("ano").isin(*years))
    pick = [F.max(F.when(F.col("ano") == y, F.col("ipca_mes"))).alias(f"y{i + 1}")
            for i, y in enumerate(years)]
    labels = (sheets.groupBy("index_id").agg(F.min("economy").alias("economy"))
              .join(F.broadcast(economies.select("economy", "month_labels")), "economy")
              .select("index_id", F.posexplode("month_labels").alias("mes_num", "mes"))
              .withColumn("mes_num", F.col("mes_num") + 1))
    found = m.groupBy("index_id", "mes_num").agg(*pick)
    return (labels.join(m.select("index_id").distinct(), "index_id", "left_semi")
            .join(found, ["index_id", "mes_num"], "left")
            .select("index_id", "mes_num", "mes", "y1", "y2", "y3").orderBy("index_id", "mes_num"))


def monthly_gap_check(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing months between consecutive rows of each index."""
    m = monthly_prices(Tables(spark, root)).select("index_id", "periodo_mes")
    nxt = F.lead("periodo_mes").over(Window.partitionBy("index_id").orderBy("periodo_mes"))
    g = m.withColumn("_next", nxt).where(F.col("_next").isNotNull())
    g = g.withColumn("missing_months", F.months_between("_next", "periodo_mes").cast("int") - 1)
    return g.where(F.col("missing_months") > 0).select(
        "index_id", F.add_months("periodo_mes", 1).alias("gap_start"),
        F.add_months("_next", -1).alias("gap_end"), F.col("missing_months").cast("int"))


def economy_inflation_panel(spark: SparkSession, root: str) -> DataFrame:
    """Per economy and month: reporting indices and their inflation's mean and spread.

    All aggregates are algebraic, so partial aggregation before the shuffle
    keeps a hot economy cheap.  ``(index_id, periodo_mes)`` is unique after
    ingest, so counting rows counts distinct indices.
    """
    t = Tables(spark, root)
    m = monthly_prices(t).join(t.price_indices.select("index_id", "economy", "kind"), "index_id")
    g = m.groupBy("economy", "periodo_mes").agg(
        F.count(F.lit(1)).alias("indices"), F.count("ipca_mes").alias("reporting"),
        F.avg("ipca_mes").alias("mean_ipca"), F.stddev_samp("ipca_mes").alias("std_ipca"),
        F.avg(F.when(F.col("kind") == "headline", F.col("ipca_mes"))).alias("headline_mean"))
    return g.withColumn("std_ipca", F.when(F.col("reporting") >= 2, F.col("std_ipca")))


def approx_inflation_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per economy and month from a mergeable sketch."""
    t = Tables(spark, root)
    m = (monthly_prices(t).join(t.price_indices.select("index_id", "economy"), "index_id")
         .where(F.col("ipca_mes").isNotNull()))
    q = F.percentile_approx("ipca_mes", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    return (m.groupBy("economy", "periodo_mes").agg(F.count("ipca_mes").alias("n"), q.alias("_q"))
            .select("economy", "periodo_mes", "n", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))


def inflation_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width bin counts of each index's monthly inflation."""
    return dist.histogram(monthly_prices(Tables(spark, root)), KEYS, "ipca_mes")


def kernel_density(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of each index's monthly inflation."""
    return dist.kernel_density(monthly_prices(Tables(spark, root)), KEYS, "ipca_mes", points)


def normal_qq(spark: SparkSession, root: str) -> DataFrame:
    """Standardised order statistics against normal quantiles."""
    return dist.normal_qq(monthly_prices(Tables(spark, root)), KEYS, "ipca_mes")


def box_summary(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outlier count per index."""
    return dist.box_summary(monthly_prices(Tables(spark, root)), KEYS, "ipca_mes")


def letter_values(spark: SparkSession, root: str) -> DataFrame:
    """Nested tail quantiles per index."""
    return dist.letter_values(monthly_prices(Tables(spark, root)), KEYS, "ipca_mes")


def seasonal_distribution(spark: SparkSession, root: str, points: int = 100) -> DataFrame:
    """Density and quartiles per index, measure (level or diff) and calendar month."""
    m = first_difference_frame(monthly_prices(Tables(spark, root)))
    long = m.select("index_id", "mes_num", F.explode(F.array(
        F.struct(F.lit("level").alias("measure"), F.col("ipca_mes").alias("v")),
        F.struct(F.lit("diff").alias("measure"), F.col("diff").alias("v")))).alias("_m"))
    long = long.select("index_id", "mes_num", "_m.measure", "_m.v")
    keys = ["index_id", "measure", "mes_num"]
    s = dist.sorted_values(long, keys, "v")
    s = s.withColumns({
        "q1": dist.interp_quantile(F.col("vals"), F.col("n"), 0.25),
        "median": dist.interp_quantile(F.col("vals"), F.col("n"), 0.5),
        "q3": dist.interp_quantile(F.col("vals"), F.col("n"), 0.75),
    })
    s = s.withColumn("n", F.col("n").cast("bigint"))
    return dist.density_from_sorted(s, keys, points, pad_bandwidths=2.0, extra=["n", "q1", "median", "q3"])
