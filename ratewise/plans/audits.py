"""Audits of the rate and price jobs: what was rejected, revised, lost on the way or outdated in the store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import month_text
from ..operators.stepfun import month_pieces
from ..sources import archives, holidays, rate_lines
from ..sources.price_lines import rejected_price_lines
from ..sources.tables import Tables, spread_by_key
from . import extract, indicators, prices, rates, warehouse

REVISED_COLUMNS = sorted(set(rate_lines.TYPED_COLUMNS) - {"reuniao_data"})


def _rejected_cell(reason) -> Column:
    """The raw column whose cell failed: both ends of a validity come from one cell."""
    column = F.regexp_replace(reason, "^unparseable ", "")
    return F.when(column.startswith("vigencia_"), "periodo_vigencia").otherwise(column)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines of decision files, rate pages and price archives, counted by series, file and reason."""
    t = Tables(spark, root)
    decisions = rates.rate_history_quarantine_frame(t.rate_history).select(
        F.lit("decision").alias("source"), "series_id", F.col("file_name").alias("file"), _rejected_cell("reason").alias("reason"))
    pages = extract.rate_page_ingest_frames(t.rate_pages)[1].select(
        F.lit("page"), "series_id", F.col("page_id").cast("string"), _rejected_cell("reason"))
    lines = extract.archive_price_lines(t.sheet_archives, t.price_indices)
    sheet_lines = rejected_price_lines(lines, t.economies).select(F.lit("archive"), "index_id", "file_name", "reason")
    unreadable = archives.archive_quarantine(t.sheet_archives).join(t.sheet_archives.select("path", "index_id"), "path").select(
        F.lit("archive"), "index_id", "path", F.lit("archive"))
    return (reduce(DataFrame.union, [decisions, pages, sheet_lines, unreadable])
            .groupBy("source", "series_id", "file", "reason").agg(F.count(F.lit(1)).alias("lines")))


def decision_revisions_frame(rate_history: DataFrame) -> DataFrame:
    """Differences between each decision file and the series' file before it.

    Every decision is sent to two comparisons, as the newer side of its own
    file's and as the older side of the next file's, and both sides meet in
    one aggregation by file and meeting date.
    """
    by_age = Window.partitionBy("series_id").orderBy("fetched_at", "file_name")
    files = (rate_history.groupBy("series_id", "file_name").agg(F.max("fetched_at").alias("fetched_at"))
             .select("series_id", "file_name", F.lag("file_name").over(by_age).alias("previous"),
                     F.lead("file_name").over(by_age).alias("next")))
    good, _ = rate_lines.ingest_lines(rate_history, ["series_id", "file_name", "row_no"])
    first_line = F.min(F.struct("row_no", *REVISED_COLUMNS)).alias("line")
    decisions = good.where("reuniao_data is not null").groupBy("series_id", "file_name", "reuniao_data").agg(first_line)

    line, absent = F.struct(*[f"line.{c}" for c in REVISED_COLUMNS]), F.lit(None)
    newer = F.struct(F.col("file_name").alias("file"), F.col("previous").alias("previous_file"), line.alias("new"), absent.alias("old"))
    older = F.struct(F.col("next").alias("file"), F.col("file_name").alias("previous_file"), absent.alias("new"), line.alias("old"))
    sides = (decisions.join(files, ["series_id", "file_name"])
             .select("series_id", "reuniao_data", F.inline(F.array(newer, older)))
             .where("file is not null and previous_file is not null"))
    both = sides.groupBy("series_id", "file", "reuniao_data", "previous_file").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in REVISED_COLUMNS]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    result = both.select("series_id", F.col("file").alias("file_name"), "reuniao_data", "previous_file", change.alias("change"),
                         F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    return result.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def decision_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Decisions that each fetched file added, removed or changed against the file before it."""
    return decision_revisions_frame(Tables(spark, root).rate_history)


def series_coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every rate series after each stage of the monthly job, and the stage where it drops out."""
    t = Tables(spark, root)
    lines = warehouse.materialise(rate_lines.type_decision_cells(rate_lines.not_blank(rate_lines.keep_latest_file(t.rate_history))))
    decisions = warehouse.materialise(rates.effective_decisions_frame(
        spread_by_key(lines.where("error is null"), "series_id", counted=lines), t.rate_series, t.economies, with_series_info=True))
    months = warehouse.materialise(rates.monthly_compounding_frame(rates.monthly_factors_frame(decisions, t.holiday_calendars)))
    monthly = indicators.indicators_monthly_frame(months, prices.monthly_prices(t), t.rate_series)

    rows = F.count(F.lit(1))
    stages = [
        lines.groupBy("series_id").agg(rows.alias("raw_lines"), F.count_if(F.col("error").isNull()).alias("parsed_lines")),
        decisions.groupBy("series_id").agg(rows.alias("decisions")),
        months.groupBy("series_id").agg(rows.alias("months")),
        monthly.groupBy("series_id").agg(rows.alias("indicator_months"), F.min("periodo_mes").alias("first_month"),
                                         F.max("periodo_mes").alias("last_month")),
    ]
    counts = {"raw": "raw_lines", "parsed": "parsed_lines", "decisions": "decisions", "months": "months",
              "indicators": "indicator_months"}
    out = reduce(lambda left, right: left.join(right, "series_id", "left"), stages, t.rate_series.select("series_id"))
    out = out.fillna(0, list(counts.values()))
    stopped = F.coalesce(*[F.when(F.col(column) == 0, F.lit(stage)) for stage, column in counts.items()])
    return out.select("series_id", *counts.values(), "first_month", "last_month", stopped.alias("stopped_at"))


def validity_compounding_check(spark: SparkSession, root: str) -> DataFrame:
    """The realised rate of each decision's validity, compounded here and as published."""
    t = Tables(spark, root)
    decisions = rates.effective_decisions_frame(rates.typed_lines_by_series(t), t.rate_series, t.economies,
                                                with_series_info=True)
    closed = decisions.where("end_date is not null and realised_pctaa is not null")
    keys = ["series_id", "start_date", "end_date", "realised_pctaa", "published_pct", "day_basis"]
    days = (month_pieces(closed, holidays.holidays_by_month(t.holiday_calendars))
            .groupBy(*keys).agg(F.sum("n_days").cast("int").alias("business_days")))
    computed = (F.pow(1 + F.col("realised_pctaa") / 100, F.col("business_days") / F.col("day_basis")) - 1) * 100
    return days.withColumn("computed_pct", computed).select(
        "series_id", "start_date", "end_date", "business_days", "published_pct", "computed_pct",
        (F.col("computed_pct") - F.col("published_pct")).alias("difference"))


def _differ(a: str, b: str, relative: float) -> Column:
    """Whether two values differ by more than a relative tolerance; null equals null only."""
    x, y = F.col(a), F.col(b)
    return (F.when(x.isNotNull() & y.isNotNull(), F.abs(x - y) > relative * F.greatest(F.abs(x), F.abs(y)))
            .otherwise(x.isNotNull() | y.isNotNull()))


def store_drift(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Months whose stored values no longer equal the current ones, or that one side lacks.

    Both sides hold ``series_id``, ``periodo_mes`` as text, and the values
    ``meta``, ``selic`` and ``ipca``.
    """
    keys, values = ["series_id", "periodo_mes"], ["meta", "selic", "ipca"]
    sides = [side.select(*keys, *[F.col(v).alias(f"{name}_{v}") for v in values], F.lit(True).alias(f"in_{name}"))
             for name, side in (("stored", stored), ("current", current))]
    both = sides[0].join(sides[1], keys, "full")
    changed = reduce(Column.__or__, [_differ(f"stored_{v}", f"current_{v}", 0.0 if v == "ipca" else 1e-9) for v in values])
    kind = F.when(F.col("in_current").isNull(), "gone").when(F.col("in_stored").isNull(), "missing").when(changed, "changed")
    return both.withColumn("kind", kind).where("kind is not null").select(
        *keys, "kind", *[f"{side}_{v}" for v in values for side in ("stored", "current")])


def warehouse_drift_report(spark: SparkSession, root: str, d1: str = "2025-05-15", d2: str = "2025-07-01") -> DataFrame:
    """Warehouse months, loaded up to two run dates, that differ from today's indicators.

    An insert-only load keeps the first values of a month, so later
    revisions show up here.
    """
    names = {"meta": F.col("meta_acumulada_mes"), "selic": F.col("selic_acumulada_mes"), "ipca": F.col("ipca_mes").cast("float")}

    def side(df: DataFrame) -> DataFrame:
        return df.select("series_id", month_text("periodo_mes").alias("periodo_mes"), *[c.alias(n) for n, c in names.items()])

    t = Tables(spark, root)
    monthly_prices = warehouse.stored_prices(t)
    *refreshes, today = warehouse.factors_as_of(t, [d1, d2, None])
    stored = side(warehouse.load_refreshes(spark, refreshes, monthly_prices))
    return store_drift(stored, side(indicators.indicators_from_factors(today, monthly_prices, text_month=False)))


def published_changes_frame(monthly: DataFrame, limit: float = 0.05) -> DataFrame:
    """Published changes of each index against those of its own level: ``months, off, greatest_gap, greatest_month``.

    Earlier levels are found by calendar month, so a missing month leaves its
    figures unchecked.
    """
    by_month = Window.partitionBy("index_id").orderBy("month_no")
    back = lambda k: F.max("numero_indice").over(by_month.rangeBetween(-k, -k))
    # Twelve months in a row hold one December.
    december = F.max(F.when(F.col("mes_num") == 12, F.col("numero_indice"))).over(by_month.rangeBetween(-12, -1))
    earlier = {"ipca_mes": back(1), "var_trimestral": back(3), "var_semestral": back(6), "var_12_meses": back(12), "var_no_ano": december}
    levels = monthly.withColumn("month_no", F.col("ano") * 12 + F.col("mes_num")).withColumns({f"_{c}": level for c, level in earlier.items()})
    figures = F.inline(F.array(*[F.struct(F.lit(c).alias("figure"), F.col(c).alias("published"), F.col(f"_{c}").alias("earlier")) for c in earlier]))
    gap = F.abs(F.col("published") - (F.try_divide(F.col("numero_indice"), F.col("earlier")) - 1) * 100)
    checked = levels.select("index_id", "periodo_mes", "numero_indice", figures).select("index_id", "figure", "periodo_mes", gap.alias("gap"))
    return checked.where("gap is not null").groupBy("index_id", "figure").agg(
        F.count(F.lit(1)).alias("months"), F.count_if(F.col("gap") > limit).alias("off"), F.max("gap").alias("greatest_gap"),
        F.max_by("periodo_mes", "gap").alias("greatest_month"))


def price_figures_check(spark: SparkSession, root: str, limit: float = 0.05) -> DataFrame:
    """Months in which a published change strays from the index's own level by more than ``limit`` points."""
    return published_changes_frame(prices.monthly_prices(Tables(spark, root)), limit)
