"""Data-quality profiles of the raw and typed decision and price tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.quality import null_profile, schema_profile, type_profile
from ..sources.tables import Tables
from .rates import rate_history_ingest_frame


def raw_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per column of the raw decision and price-sheet lines."""
    t = Tables(spark, root)
    return null_profile(t.rate_history, "rate_history").unionByName(
        null_profile(t.price_sheets, "price_sheets"))


def raw_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """Name, type and non-null count of each column of the typed decisions."""
    return schema_profile(rate_history_ingest_frame(Tables(spark, root).rate_history))


def mixed_type_profile(spark: SparkSession, root: str) -> DataFrame:
    """Kinds of raw text per column of both raw tables, flagging mixed columns."""
    t = Tables(spark, root)
    return type_profile(t.rate_history, "rate_history").unionByName(
        type_profile(t.price_sheets, "price_sheets"))
