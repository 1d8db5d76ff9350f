"""Row-level value rules: NaN handling, clamping and the clean-row predicate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes null; other values, null included, are kept."""
    return F.nanvl(_c(col), F.lit(None).cast("double"))


def is_number(col: str | Column) -> Column:
    """Non-null and not NaN."""
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c)


def clamp(col: str | Column, lo: float, hi: float) -> Column:
    """Moves values outside ``[lo, hi]`` to the nearer bound; null stays null.

    ``least(greatest(x, lo), hi)`` would turn null into ``lo``, hence the ``when``.
    """
    c = _c(col)
    return F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c)


def is_clean_reading() -> Column:
    """A reading is clean when it has a time, a region and a positive, non-NaN consumption.

    Spark orders NaN above every number, so ``> 0`` alone would keep it.
    """
    kwh = F.col("power_consumption")
    return (
        F.col("timestamp").isNotNull()
        & F.col("region").isNotNull()
        & (kwh > 0)
        & ~F.isnan(kwh)
    )


def is_true(col: str | Column) -> Column:
    """True only for a true flag; null counts as false."""
    return F.coalesce(_c(col), F.lit(False))
