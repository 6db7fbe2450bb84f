"""Special functions for statistics, evaluated on the JVM.

Spark bundles Apache Commons Math; ``java_method`` reaches its error
function, inverse error function and regularised incomplete beta function,
so p-values and normal quantiles need no Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.java_method(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def normal_ppf(p) -> Column:
    """Standard normal quantile of ``p`` in (0, 1)."""
    return math.sqrt(2.0) * _call(_ERF, "erfInv", 2.0 * _col(p) - 1.0)


def regularized_beta(x, a, b) -> Column:
    return _call(_BETA, "regularizedBeta", _col(x), _col(a), _col(b))


def pearson_p_value(r, n) -> Column:
    """Two-sided p-value of a sample correlation: I_{1-r^2}((n-2)/2, 1/2)."""
    rr, nn = _col(r), _col(n)
    x = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1.0 - rr * rr))
    return F.when(nn > 2, regularized_beta(x, (nn - 2) / 2.0, F.lit(0.5)))
