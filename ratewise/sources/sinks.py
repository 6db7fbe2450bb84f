"""Writers for delimited files, text lines and typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = True) -> str:
    """Overwrite ``path`` with delimited text; nulls are written as empty fields."""
    (df.write.mode("overwrite").option("sep", sep).option("header", header)
     .option("nullValue", "").csv(path))
    return path


def write_lines_by(df: DataFrame, path: str, group: str, order: str, line: str = "line") -> str:
    """Write ``line`` as headerless text, one folder per ``group`` value, in ``order``."""
    (df.select(group, order, line).repartition(group).sortWithinPartitions(group, order)
     .select(group, line).write.mode("overwrite").partitionBy(group).text(path))
    return path


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return it as stored, so later steps start from its files."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).parquet(path)
    return path
