"""Aggregate measures, each defined once and used by every gold table.

All are Spark built-ins, so they run as partial (map-side) plus final hash
aggregation: a hot group key is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.values import is_true


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def agg_sum(col: str | Column) -> Column:
    """Sum of non-null values; null when the group has none."""
    return F.sum(_c(col))


def agg_sum_or_zero(col: str | Column) -> Column:
    """Sum of non-null values; 0 when the group has none."""
    return F.coalesce(F.sum(_c(col)), F.lit(0.0))


def agg_mean(col: str | Column) -> Column:
    return F.avg(_c(col))


def agg_count() -> Column:
    """Rows in the group, whatever their nulls."""
    return F.count(F.lit(1))


def agg_count_true(flag: str | Column) -> Column:
    """Rows whose flag is true (flagged readings, not episodes); null counts as false."""
    return F.count_if(is_true(flag))


def agg_stddev(col: str | Column) -> Column:
    """Sample standard deviation (divisor n-1); null for a single row."""
    return F.stddev_samp(_c(col))


def agg_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both sides are non-null.

    Built from the regression moments so that a constant side or fewer than two
    pairs give null instead of a division-by-zero error under ANSI mode.
    """
    xc, yc = _c(x), _c(y)
    sxy = F.regr_sxy(yc, xc)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    # Guard against rounding pushing |r| a hair above 1.
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def rate(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
