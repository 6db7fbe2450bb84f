"""Calendar arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1900-01-01 was a Monday; weekday counts are measured from it.
_MONDAY_EPOCH = "1900-01-01"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _weekdays_before(d: Column) -> Column:
    n = F.datediff(d, F.to_date(F.lit(_MONDAY_EPOCH)))
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def weekday_count(start, end) -> Column:
    """Monday-to-Friday dates in ``[start, end]``; 0 when end < start."""
    s, e = _col(start), _col(end)
    n = _weekdays_before(F.date_add(e, 1)) - _weekdays_before(s)
    return F.greatest(n, F.lit(0)).cast("int")


def is_weekday(d) -> Column:
    return F.dayofweek(_col(d)).between(2, 6)


def month_start(d) -> Column:
    return F.trunc(_col(d), "month")


def month_text(d) -> Column:
    return F.date_format(_col(d), "yyyy-MM")


def month_end_timestamp(d) -> Column:
    """Last second of the month holding ``d`` (23:59:59 of its last day)."""
    return (F.last_day(_col(d)).cast("timestamp_ntz")
            + F.expr("INTERVAL '23:59:59' HOUR TO SECOND"))


def decade(year) -> Column:
    return (F.floor(_col(year) / 10) * 10).cast("int")
