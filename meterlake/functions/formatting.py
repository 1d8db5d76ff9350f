"""Report labels: totals with thousands separators, means with two decimals.

Both round exact halves to even before formatting, so the label of 2.5 is '2'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_label(col: str | Column) -> Column:
    """Nearest integer (halves to even), digits grouped by commas, e.g. '12,345'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.format_number(F.bround(c, 0), 0)


def mean_label(col: str | Column) -> Column:
    """Two decimals (halves to even), integer part grouped by commas, e.g. '1,234.50'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.format_number(F.bround(c, 2), 2)
