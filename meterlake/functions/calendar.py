"""Calendar keys derived from the naive reading timestamp.

Timestamps are ``timestamp_ntz`` so no session time zone shifts the keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms of a reading time: date and time separated by a space or a 'T'.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
# The strict form used by upload audits: 'yyyy-MM-dd HH:mm:ss' only.
STRICT_TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(text: str | Column, pattern: str = TIMESTAMP_TEXT_PATTERN) -> Column:
    """Text to ``timestamp_ntz``; null when the text is not a valid time of ``pattern``.

    ``try_cast`` alone would also accept dates without a time and fractions, so the
    shape is checked first; impossible dates such as month 13 still give null.
    """
    t = _c(text)
    return F.when(t.rlike(pattern), t.try_cast("timestamp_ntz"))


def reading_date(ts: str | Column = "timestamp") -> Column:
    return F.to_date(_c(ts))


def reading_hour(ts: str | Column = "timestamp") -> Column:
    return F.hour(_c(ts)).cast("int")


def reading_month(ts: str | Column = "timestamp") -> Column:
    """Year-month label such as ``2025-01``."""
    return F.date_format(_c(ts), "yyyy-MM")


def reading_year(ts: str | Column = "timestamp") -> Column:
    return F.year(_c(ts)).cast("int")


def reading_weekday(ts: str | Column = "timestamp") -> Column:
    """1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(_c(ts)).cast("int")


def month_of_year(ts: str | Column = "timestamp") -> Column:
    return F.month(_c(ts)).cast("int")
