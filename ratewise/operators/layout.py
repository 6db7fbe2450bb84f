"""Putting lists and tables side by side by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lists_side_by_side(values: DataFrame, keys: list[str], name: str, value: str, columns: list[str],
                       row_no: str = "row_no") -> DataFrame:
    """Turn long ``(keys, name, value)`` rows into one column per name, each a list of its own.

    Row ``row_no`` (from 0) of a key holds the distinct values of each column
    in ascending order, and null where a column's list has ended.  A key has as
    many rows as its longest list.  Names that ``columns`` leaves out and null
    values are ignored.
    """
    listed = values.where(F.col(name).isin(columns) & F.col(value).isNotNull()).select(*keys, name, value).distinct()
    at = F.row_number().over(Window.partitionBy(*keys, name).orderBy(value)) - 1
    return listed.withColumn(row_no, at).groupBy(*keys, row_no).pivot(name, columns).agg(F.first(value))


def join_by_position(left: DataFrame, right: DataFrame, keys: list[str], order: str, how: str = "inner",
                     row_no: str = "row_no") -> DataFrame:
    """Join two tables row by row within each key: the first with the first, and so on.

    Both sides are put in order by their column ``order``, which gives way to
    ``row_no``, counted from 0.  An outer join keeps the rows by which one side
    is longer; null keys match each other.
    """
    def numbered(df: DataFrame) -> DataFrame:
        at = F.row_number().over(Window.partitionBy(*keys).orderBy(order)) - 1
        return df.withColumn("_at", at).drop(order).withColumnRenamed("_at", row_no)

    sides, on = (numbered(left), numbered(right)), [*keys, row_no]
    a, b = (side.select(F.struct(*on).alias(f"_{k}"), *[c for c in side.columns if c not in on]) for k, side in enumerate(sides))
    joined = a.join(b, F.col("_0").eqNullSafe(F.col("_1")), how).withColumn("_on", F.coalesce("_0", "_1"))
    return joined.select("_on.*", *[c for side in sides for c in side.columns if c not in on])
