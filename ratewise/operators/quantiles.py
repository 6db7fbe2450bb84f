"""Exact and approximate quantiles per group.

Exact quantiles interpolate linearly between order statistics at position
``p x (n - 1)`` (Spark's ``percentile``).  Grouped exact percentiles buffer a
group's values; the groups used here are one series (bounded by its months),
while cross-series groups use the mergeable ``percentile_approx`` sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(value: str, probs: list[float]) -> Column:
    return F.percentile(F.col(value), F.array(*[F.lit(float(p)) for p in probs]))


def quartiles(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``(keys, n, q1, median, q3)`` over non-null values."""
    q = exact_quantiles(value, [0.25, 0.5, 0.75])
    return (df.where(F.col(value).isNotNull()).groupBy(*keys)
            .agg(F.count(value).alias("n"), q.alias("_q"))
            .select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def iqr_flags(df: DataFrame, keys: list[str], value: str, upper_anchor: str = "q3",
              approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Attach ``q1``, ``q3`` and ``is_outlier`` (1.5 IQR fences) to each row.

    ``upper_anchor='q1'`` measures the upper fence from the lower quartile.
    ``approx`` uses the mergeable sketch for groups too large to buffer.
    """
    if upper_anchor not in ("q1", "q3"):
        raise ValueError("upper_anchor must be 'q1' or 'q3'")
    probs = F.array(F.lit(0.25), F.lit(0.75))
    if approx:
        # Mergeable sketch: partial aggregation keeps a hot group cheap.
        stats = (df.where(F.col(value).isNotNull()).groupBy(*keys)
                 .agg(F.percentile_approx(value, probs, accuracy).alias("_q"))
                 .select(*keys, F.col("_q")[0].cast("double").alias("q1"),
                         F.col("_q")[1].cast("double").alias("q3")))
        out = df.join(stats, keys, "left")
    else:
        q = F.percentile(F.col(value), probs).over(Window.partitionBy(*keys))
        out = (df.withColumn("_q", q)
               .withColumns({"q1": F.col("_q")[0], "q3": F.col("_q")[1]}).drop("_q"))
    iqr = F.col("q3") - F.col("q1")
    anchor = F.col(upper_anchor)
    flag = (F.col(value) < F.col("q1") - 1.5 * iqr) | (F.col(value) > anchor + 1.5 * iqr)
    return out.withColumn("is_outlier", F.coalesce(flag, F.lit(False)))
