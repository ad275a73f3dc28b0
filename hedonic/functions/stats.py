"""Aggregate column expressions with the edge-case rules of the analysis.

Spark 4 runs with ANSI arithmetic, so a zero variance would raise inside the
built-in ``corr`` or ``regr_slope``. These helpers build the same statistics
from ``covar_pop`` and ``var_pop`` (both computed with Spark's numerically
stable merge) and divide with ``try_divide`` so degenerate groups give NULL.
All of them are plain aggregate expressions: use them inside ``agg`` and they
partially aggregate map-side like any built-in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _d(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("double")


def pearson_r(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation; NULL when either variance is zero or n < 2."""
    x, y = _d(x), _d(y)
    return F.when(F.count(F.when(x.isNotNull() & y.isNotNull(), 1)) >= 2,
                  F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y))))


def ols_slope(y: str | Column, x: str | Column) -> Column:
    """Least-squares slope of y on x; NULL when x is constant or n < 2."""
    x, y = _d(x), _d(y)
    return F.when(F.count(F.when(x.isNotNull() & y.isNotNull(), 1)) >= 2,
                  F.try_divide(F.covar_pop(x, y), F.var_pop(x)))


def ols_intercept(y: str | Column, x: str | Column) -> Column:
    """Least-squares intercept of y on x, NULL exactly when the slope is."""
    x, y = _d(x), _d(y)
    both = x.isNotNull() & y.isNotNull()
    return F.avg(F.when(both, y)) - ols_slope(y, x) * F.avg(F.when(both, x))


def skewness_unbiased(x: str | Column) -> Column:
    """Bias-corrected sample skewness G1 = g1 * sqrt(n(n-1)) / (n-2).

    NULL for fewer than three values and 0 for a constant column.
    """
    x = _d(x)
    n = F.count(x).cast("double")
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(F.var_pop(x) == 0, F.lit(0.0))
            .otherwise(F.skewness(x) * F.sqrt(n * (n - 1)) / (n - 2)))


def stddev_sample(x: str | Column) -> Column:
    """Sample standard deviation (divisor n - 1), NULL for fewer than two values."""
    x = _d(x)
    return F.when(F.count(x) >= 2, F.stddev_samp(x))
