"""Compounding annual percentage rates over business days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def daily_factor(rate_pctaa, basis) -> Column:
    """Annual percent to a one-business-day growth factor: (1 + r/100)^(1/basis)."""
    r = F.col(rate_pctaa) if isinstance(rate_pctaa, str) else rate_pctaa
    b = F.col(basis) if isinstance(basis, str) else basis
    return F.pow(F.lit(1.0) + r / 100.0, F.lit(1.0) / b)


def piece_factor(rate_pctaa: str, n_days: str, basis: str) -> Column:
    """Growth over ``n_days`` business days, null when the rate is null or no day."""
    r, n = F.col(rate_pctaa), F.col(n_days)
    return F.when(r.isNotNull() & (n > 0),
                  F.pow(F.lit(1.0) + r / 100.0, n / F.col(basis)))


def factor_to_pct(factor) -> Column:
    f = F.col(factor) if isinstance(factor, str) else factor
    return (f - 1.0) * 100.0
