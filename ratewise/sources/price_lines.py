"""Ingest of report-style price sheets.

A sheet is exported one line per row with its file name and position.  Data
lines give a year only in January; title, header, blank and footnote lines
are mixed in; an index may span two files, and a year never carries over
from one file to the next.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as tx
from ..functions.dates import decade
from .schemas import PRICE_CELLS

VALUE_CELLS = PRICE_CELLS[2:]
MONTHLY_COLUMNS = ["index_id", "periodo_mes", "ano", "mes", "mes_num", "decada",
                   "numero_indice", "ipca_mes", "var_trimestral", "var_semestral",
                   "var_no_ano", "var_12_meses"]


def keep_data_lines(lines: DataFrame, max_nulls: int = 1) -> DataFrame:
    """Drop lines with more than ``max_nulls`` null counted cells."""
    nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in PRICE_CELLS])
    return lines.where(nulls <= max_nulls)


def dated_price_lines(lines: DataFrame, month_labels: DataFrame, order_key: str = "file_name",
                      position: str = "row_no", prefer: list[str] | None = None) -> DataFrame:
    """Data lines with their year and month number, null where a line has none.

    ``lines`` holds ``index_id, economy, <order_key>, <position>`` and the
    eight cells; ``month_labels`` is ``(economy, month_labels)``, broadcast as
    a fixed reference table.  The year fill runs in a window partitioned by
    ``index_id`` (a sheet is a few hundred lines), carrying the file along so
    a year never crosses into another file.
    """
    kept = keep_data_lines(lines)
    w = (Window.partitionBy("index_id").orderBy(order_key, position)
         .rowsBetween(Window.unboundedPreceding, 0))
    tagged = F.when(F.col("ano").isNotNull(), F.struct(F.col(order_key).alias("f"), F.col("ano").alias("a")))
    last_year = F.last(tagged, ignorenulls=True).over(w)
    filled = kept.withColumn(
        "ano_filled",
        F.when(last_year.getField("f") == F.col(order_key), last_year.getField("a")))
    labels = F.broadcast(month_labels.select("economy", "month_labels"))
    return filled.join(labels, "economy", "left").select(
        "index_id", *dict.fromkeys([order_key, position, *(prefer or [])]),
        tx.trim_space("ano_filled").try_cast("int").alias("ano"),
        tx.trim_space("mes").alias("mes"),
        tx.lookup_position(F.col("month_labels"), "mes").alias("mes_num"),
        *[tx.clean_cell(c).alias(c) for c in VALUE_CELLS])


def rejected_price_lines(lines: DataFrame, month_labels: DataFrame, order_key: str = "file_name",
                         position: str = "row_no") -> DataFrame:
    """Data lines without a year or a known month: ``(index_id, file, position, reason)``."""
    dated = dated_price_lines(lines, month_labels, order_key, position)
    reason = F.when(F.col("ano").isNull(), "ano").when(F.col("mes_num").isNull(), "mes")
    return dated.select("index_id", order_key, position, reason.alias("reason")).where("reason is not null")


def typed_monthly_prices(lines: DataFrame, month_labels: DataFrame,
                         order_key: str = "file_name", position: str = "row_no",
                         prefer: list[str] | None = None) -> DataFrame:
    """Typed monthly rows, one per index and month.

    The de-duplication reuses the partitioning by ``index_id`` of
    ``dated_price_lines``, so downstream per-index windows need no further
    shuffle.  When two lines give one index and month, the greatest
    ``prefer`` tuple wins (default: file, then position).
    """
    prefer = prefer or [order_key, position]
    typed = dated_price_lines(lines, month_labels, order_key, position, prefer)
    typed = typed.withColumns({c: tx.decimal_from_clean(c) for c in VALUE_CELLS})
    typed = typed.where(F.col("ano").isNotNull() & F.col("mes_num").isNotNull())
    typed = typed.withColumn("periodo_mes", F.make_date("ano", "mes_num", F.lit(1)))
    pick = Window.partitionBy("index_id", "periodo_mes").orderBy(*[F.col(c).desc() for c in prefer])
    one = typed.withColumn("_rn", F.row_number().over(pick)).where(F.col("_rn") == 1)
    return one.select(
        "index_id", "periodo_mes", "ano", "mes", "mes_num", decade("ano").alias("decada"),
        F.col("numero_indice"), F.col("var_mensal").alias("ipca_mes"), "var_trimestral",
        "var_semestral", "var_no_ano", "var_12_meses")
