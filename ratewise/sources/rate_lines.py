"""Ingest of raw rate-decision lines.

A decision file is a headerless tab-separated table fetched from the
publisher, newest decision first.  Each line keeps its file name and line
position so that order-dependent checks stay possible after a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as tx
from .schemas import RATE_CELLS

TYPED_COLUMNS = ["reuniao_num", "reuniao_data", "reuniao_vies", "vigencia_inicio",
                 "vigencia_fim", "meta_pctaa", "tban_pctam", "taxa_pct", "taxa_pctaa"]
DECIMAL_CELLS = ["meta_pctaa", "tban_pctam", "taxa_pct", "taxa_pctaa"]


def read_decision_files(spark: SparkSession, path: str, folder_keys: dict[str, str] | None = None) -> DataFrame:
    """Read headerless decision files into ``(file_name, row_no, cells...)``.

    ``folder_keys`` names columns, with their types, that stand in folder
    names such as ``page_id=7``; they come first in the result.

    Each file is read whole so that line positions are exact; a decision
    file is one series' history, a few hundred lines.  Blank lines keep
    their position but are dropped later as all-null lines.
    """
    keys = folder_keys or {}
    schema = ", ".join(f"{name} {kind}" for name, kind in {"value": "string", **keys}.items())
    files = spark.read.schema(schema).text(path, wholetext=True).select(
        *keys, F.col("_metadata.file_path").alias("file_name"), F.col("value"))
    lines = files.select(
        *keys, "file_name",
        F.posexplode(F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")).alias("row_no", "line"))
    cells = F.split("line", "\t")
    return lines.select(
        *keys, "file_name", F.col("row_no").cast("int"),
        *[F.nullif(F.get(cells, i), F.lit("")).alias(c) for i, c in enumerate(RATE_CELLS)])


def latest_files(raw: DataFrame, key: str = "series_id") -> DataFrame:
    """One row per series: its newest file (latest fetched_at, then greatest name).

    A partial aggregate first reduces lines to files, so a series with a very
    large history costs no more than its file count.
    """
    per_file = raw.groupBy(key, "file_name").agg(F.max("fetched_at").alias("fetched_at"))
    return (per_file.groupBy(key)
            .agg(F.max_by("file_name", F.struct("fetched_at", "file_name")).alias("file_name")))


def keep_latest_file(raw: DataFrame, key: str = "series_id") -> DataFrame:
    return raw.join(latest_files(raw, key), [key, "file_name"], "left_semi")


def not_blank(df: DataFrame, cells=RATE_CELLS) -> DataFrame:
    return df.where(~reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cells]))


def type_decision_cells(lines: DataFrame) -> DataFrame:
    """Type the eight text cells and explain the first failure in ``error``.

    ``error`` is null for a good line.  Blank lines must be removed first.
    Typing runs in stages (clean, split, parse, check) so that every regex
    and date parse is evaluated once per cell.  The result leaves through a
    generator, which keeps later filters on ``error`` from repeating the
    parsing below it.
    """
    keep = [c for c in lines.columns if c not in RATE_CELLS]
    clean = {f"_{c}": tx.clean_cell(c) for c in ["reuniao_data", "reuniao_vies", *DECIMAL_CELLS]}
    staged = lines.select(*keep, tx.trim_space("reuniao_num").alias("reuniao_num"),
                          tx.trim_space("periodo_vigencia").alias("_validity"),
                          *[v.alias(k) for k, v in clean.items()])
    v = F.col("_validity")
    staged = staged.withColumns({
        "_start": F.regexp_extract(v, r"^([^-]*)", 1),
        "_end": F.regexp_extract(v, r"^[^-]*-(.*)$", 1),
    })
    staged = staged.withColumns({"_start": F.nullif(tx.trim_space("_start"), F.lit("")),
                                 "_end": F.nullif(tx.trim_space("_end"), F.lit(""))})
    parsed = staged.withColumns({
        "reuniao_data": tx.dmy_from_clean("_reuniao_data"),
        "reuniao_vies": F.col("_reuniao_vies"),
        "vigencia_inicio": tx.dmy_from_clean("_start"),
        "vigencia_fim": tx.dmy_from_clean("_end"),
        **{c: tx.decimal_from_clean(f"_{c}") for c in DECIMAL_CELLS},
    })
    checks = [("reuniao_data", "_reuniao_data"), ("vigencia_inicio", "_start"),
              ("vigencia_fim", "_end"), *[(c, f"_{c}") for c in DECIMAL_CELLS]]
    error = F.coalesce(*[F.when(F.col(raw).isNotNull() & F.col(out).isNull(),
                                F.lit(f"unparseable {out}")) for out, raw in checks])
    typed = F.struct(*TYPED_COLUMNS, error.alias("error"))
    return parsed.select(*keep, F.inline(F.array(typed)))


def ingest_lines(lines: DataFrame, id_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split non-blank raw lines into (typed decisions, quarantine)."""
    return split_by_error(type_decision_cells(not_blank(lines)), id_cols)


def split_by_error(typed: DataFrame, id_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split typed lines into (typed decisions, quarantine)."""
    good = typed.where(F.col("error").isNull()).select(*id_cols, *TYPED_COLUMNS)
    bad = typed.where(F.col("error").isNotNull()).select(*id_cols, F.col("error").alias("reason"))
    return good, bad


def rate_history_ingest_frames(rate_history: DataFrame, latest_only: bool = True
                               ) -> tuple[DataFrame, DataFrame]:
    """Typed decision lines and their quarantine, from the newest file per series."""
    raw = keep_latest_file(rate_history) if latest_only else rate_history
    return ingest_lines(raw, ["series_id", "file_name", "row_no"])


def typed_decisions(rate_history: DataFrame, latest_only: bool = True) -> DataFrame:
    return rate_history_ingest_frames(rate_history, latest_only)[0]
