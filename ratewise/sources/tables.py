"""Reading the stored input tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema.

    Column pruning and filters applied later reach the Parquet scan.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def spread_by_key(table: DataFrame, key: str, rows_per_task: int = 500_000, counted: DataFrame | None = None) -> DataFrame:
    """Deal a large table out by ``key`` in tasks whose size does not grow with the table.

    Windows and groupings by ``key`` keep these tasks.  The rows of a stored
    table are counted from its file footers alone; for rows worked out of one,
    ``counted`` is that stored table.
    """
    tasks = (table if counted is None else counted).count() // rows_per_task
    return table.repartition(tasks, key) if tasks > 1 else table


class Tables:
    """Lazy accessor for the input tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def read_delimited(spark: SparkSession, path: str, types: dict[str, str], sep: str = "\t") -> tuple[DataFrame | None, list[str]]:
    """Read delimited text with a header under declared types, or say why it cannot be.

    Columns are found by name.  An empty field is null.  A missing column, or
    a field that does not fit its type, makes the first result None and gives
    one line in the second.  Month columns (``month``) hold ``yyyy-MM``.
    """
    text = spark.read.option("header", True).option("sep", sep).csv(path)
    missing = [name for name in types if name not in text.columns]
    if missing:
        return None, [f"{path}: no column {name}" for name in missing]
    typed = {name: F.try_to_date(F.col(name), "yyyy-MM") if kind == "month" else F.col(name).try_cast(kind)
             for name, kind in types.items()}
    unreadable = text.agg(*[F.count_if(F.col(name).isNotNull() & value.isNull()).alias(name) for name, value in typed.items()]).first()
    problems = [f"{path}: {count} unreadable fields in {name}" for name, count in unreadable.asDict().items() if count]
    return (None, problems) if problems else (text.select(*[value.alias(name) for name, value in typed.items()]), [])
