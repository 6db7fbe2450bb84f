"""Parsing raw text cells into typed values.

Each parser returns the typed value, or null where a cell does not fit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings that mean "no value" in the published decision tables.
MISSING_TOKENS = ["", "n/a"]

WHITE_SPACE = " \t\n\r\f\v\u00a0"

DECIMAL_PATTERN = r"^[+-]?\d+([.,]\d+)?$"
INTEGER_PATTERN = r"^[+-]?\d+$"
DMY_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Text without white space of any kind at its ends."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def clean_cell(c) -> Column:
    """Trimmed text, or null when the cell is null, empty or ``n/a``."""
    t = trim_space(c)
    return F.when(t.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(t)


def parse_decimal(c) -> Column:
    """``14,25`` or ``14.25`` -> 14.25; missing or malformed -> null."""
    return decimal_from_clean(clean_cell(c))


def decimal_from_clean(t) -> Column:
    """Parse an already cleaned cell (trimmed, missing as null).

    The input is referenced once: a non-matching cell extracts to '' and
    fails the cast, so optimiser rewrites never duplicate the regex.
    """
    whole = F.regexp_extract(_col(t), "(" + DECIMAL_PATTERN + ")", 1)
    return F.translate(whole, ",", ".").try_cast("double")


def dmy_from_clean(t) -> Column:
    """Parse an already cleaned ``d/M/yyyy`` cell; impossible dates give null."""
    whole = F.regexp_extract(_col(t), "(" + DMY_PATTERN + ")", 1)
    return F.try_to_date(whole, "d/M/yyyy")


def named_month_date(c, months: list[str]) -> Column:
    """Parse ``06/fev/1951``, the month being one of twelve names; anything else gives null."""
    part = F.split(F.lower(trim_space(c)), "/")
    month = F.array_position(F.array(*[F.lit(m) for m in months]), F.get(part, F.lit(1)))
    return F.when(F.size(part) == 3, F.try_to_date(
        F.concat_ws("/", F.get(part, F.lit(0)), month.cast("string"), F.get(part, F.lit(2))), "d/M/yyyy"))


def parse_iso_date(c) -> Column:
    t = trim_space(c)
    return F.when(t.rlike(ISO_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def lookup_position(labels: Column, value) -> Column:
    """1-based position of the trimmed value in an array of labels, else null."""
    pos = F.array_position(labels, trim_space(value))
    return F.when(pos > 0, pos.cast("int"))


def cell_kind(c) -> Column:
    """Classify raw text as null, integer, decimal, date or text."""
    t = trim_space(c)
    is_date = ((t.rlike(DMY_PATTERN) & F.try_to_date(t, "d/M/yyyy").isNotNull())
               | (t.rlike(ISO_PATTERN) & F.try_to_date(t, "yyyy-MM-dd").isNotNull()))
    return (F.when(t.isNull() | t.isin("", "n/a"), "null")
            .when(t.rlike(INTEGER_PATTERN), "integer")
            .when(t.rlike(DECIMAL_PATTERN), "decimal")
            .when(is_date, "date")
            .otherwise("text"))
