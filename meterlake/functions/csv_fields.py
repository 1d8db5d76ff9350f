"""Field-level parsing of CSV upload lines, all JVM-side.

A line splits on commas outside double quotes; quotes are removed.  Typed
fields that do not parse give null, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, optionally signed, with an optional exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# An integer, optionally signed.
INTEGER_TEXT_PATTERN = r"^[+-]?\d+$"

# Reader options shared by every CSV line parse: double quotes, doubled quotes as
# escapes, empty fields null, white space kept as written.
CSV_LINE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def string_fields_schema(names: list[str]) -> str:
    return ", ".join(f"`{n}` string" for n in names)


def split_line(line: str | Column, names: list[str]) -> Column:
    """Struct of the line's fields bound by position to ``names`` as strings.

    Missing trailing fields are null and extra fields are ignored.
    """
    c = F.col(line) if isinstance(line, str) else line
    return F.from_csv(c, string_fields_schema(names), CSV_LINE_OPTIONS)


def field_count(line: str | Column) -> Column:
    """Number of fields: commas outside double-quoted sections, plus one."""
    c = F.col(line) if isinstance(line, str) else line
    unquoted = F.regexp_replace(c, r'"[^"]*"', "")
    return (F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit("")))) + 1


def parse_double(text: str | Column) -> Column:
    """Decimal text to double; 'NaN' is NaN; anything else null."""
    t = F.col(text) if isinstance(text, str) else text
    return (
        F.when(t == "NaN", F.lit(float("nan")))
        .when(t.rlike(DECIMAL_TEXT_PATTERN), t.try_cast("double"))
    )


def parse_boolean(text: str | Column) -> Column:
    """'true'/'false' in any case; '1', '0' and anything else null."""
    t = F.lower(F.col(text) if isinstance(text, str) else text)
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))
