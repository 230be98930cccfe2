"""Statistics built from Spark's aggregate functions.

Correlation and regression use ``covar_samp`` / ``var_samp`` and
``try_divide``, so a constant series gives null instead of an error (``corr``
raises on a zero variance under ANSI mode).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(x: Column | str, y: Column | str) -> Column:
    """Sample Pearson correlation; null for fewer than two pairs or a constant series."""
    x, y = _c(x), _c(y)
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def regression_line(x: Column | str, y: Column | str, min_pairs: int = 3) -> list[Column]:
    """Aggregates ``intercept``, ``slope`` and ``r2`` of the least-squares line y = a + b x.

    All three are null with fewer than ``min_pairs`` pairs or a constant x;
    ``r2`` is also null for a constant y.
    """
    x, y = _c(x), _c(y)
    enough = F.count(F.lit(1)) >= min_pairs
    var_x = F.var_samp(x)
    var_y = F.var_samp(y)
    cov = F.covar_samp(x, y)
    slope = F.try_divide(cov, F.when(var_x > 0, var_x))
    intercept = F.avg(y) - slope * F.avg(x)
    r2 = F.try_divide(cov * cov, F.when((var_x > 0) & (var_y > 0), var_x * var_y))
    return [
        F.when(enough, intercept).alias("intercept"),
        F.when(enough, slope).alias("slope"),
        F.when(enough, r2).alias("r2"),
    ]
