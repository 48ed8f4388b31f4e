"""Aggregate expressions that never raise under ANSI mode.

Spark's ``corr`` divides by zero on a constant column; these forms mask both
inputs to complete pairs and return NULL for degenerate groups instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def pair_mask(x, y) -> tuple[Column, Column, Column]:
    """x and y kept only where both are present, and the presence flag."""
    x, y = _c(x), _c(y)
    both = x.isNotNull() & y.isNotNull()
    return F.when(both, x.cast("double")), F.when(both, y.cast("double")), both


def pair_count(x, y) -> Column:
    _, _, both = pair_mask(x, y)
    return F.count_if(both)


def safe_corr(x, y) -> Column:
    """Pearson correlation over complete pairs; NULL for n < 2 or zero variance."""
    mx, my, _ = pair_mask(x, y)
    denom = F.stddev_pop(mx) * F.stddev_pop(my)
    return F.when(F.count(mx) >= 2, F.try_divide(F.covar_pop(mx, my), F.when(denom > 0, denom)))


def moment_skewness(x) -> Column:
    """sum((x - m)^3) / (n * s^3) with the sample deviation s."""
    x = _c(x).cast("double")
    n = F.count(x)
    return F.when(n >= 2, F.skewness(x) * F.pow((n - 1) / n, 1.5))


def moment_kurtosis(x) -> Column:
    """sum((x - m)^4) / (n * s^4) with the sample deviation s (not excess)."""
    x = _c(x).cast("double")
    n = F.count(x)
    return F.when(n >= 2, (F.kurtosis(x) + 3) * F.pow((n - 1) / n, 2))
