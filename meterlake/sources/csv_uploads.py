"""CSV upload files stored as one row per line: (file_name, line_no, line).

Parsing runs on the executors with ``from_csv`` and typed casts, so a file of
any size is split across tasks by line and nothing passes through the driver.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.functions.csv_fields import (
    DECIMAL_TEXT_PATTERN,
    INTEGER_TEXT_PATTERN,
    parse_boolean,
    parse_double,
    split_line,
)
from meterlake.functions.calendar import TIMESTAMP_TEXT_PATTERN, parse_timestamp
from meterlake.schema import READING_COLUMNS, READING_FIELDS

# Line 1 of every file is its header slot (line numbers are 1-based).
HEADER_LINE_NO = 1


def data_lines(uploads: DataFrame) -> DataFrame:
    """Lines that carry data: not the first line of their file, not empty."""
    return uploads.where((F.col("line_no") != HEADER_LINE_NO) & (F.length("line") > 0))


def _typed(field: str, dtype: T.DataType):
    c = F.col(field)
    if isinstance(dtype, T.TimestampNTZType):
        return parse_timestamp(c)
    if isinstance(dtype, T.DoubleType):
        return parse_double(c)
    if isinstance(dtype, T.BooleanType):
        return parse_boolean(c)
    # An empty field is null, quoted ("") or not.
    return F.when(c != "", c)


def parse_reading_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed readings from data lines, bound by position to the 18 reading columns.

    Missing trailing fields are null, extra ones ignored; a field that does not
    parse as its column's type is null.  ``keep`` names input columns to carry.
    """
    keep = keep or []
    fields = lines.select(*keep, split_line("line", READING_COLUMNS).alias("_f"))
    return fields.select(
        *[_typed(f"_f.{name}", dtype).alias(name) for name, dtype in READING_FIELDS],
        *keep,
    )


def _glob_pattern(path: str) -> str:
    """Regular expression for the folders that a path with ``*``, ``?``, ``[...]`` or ``{a,b}`` names."""
    out, depth = [], 0
    for token in re.findall(r"\\.|\[[^\]]+\]|.", path, re.DOTALL):
        if token in ("*", "?"):
            out.append("[^/]" + token.replace("?", ""))
        elif token.startswith("[") and len(token) > 1:
            out.append(token.replace("[!", "[^"))
        elif token == "{":
            out.append("(?:")
            depth += 1
        elif depth and token in ",}":
            out.append("|" if token == "," else ")")
            depth -= token == "}"
        else:
            out.append(re.escape(token[-1]))
    return "".join(out)


def _relative_name(landing_root: str):
    """File path relative to ``landing_root``, which may hold wildcards; an error for a file outside of it."""
    # Match on the path without its scheme: listed paths may spell it file:/ or file:///.
    root = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(?=/)", "", landing_root).strip("/")
    # Listed paths are percent-encoded, but for the plus sign.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    name = F.regexp_extract(path, f"(?s)^.*?/{_glob_pattern(root)}/+(.+)$", 1)
    return F.when(name != "", name).otherwise(F.raise_error(F.concat(path, F.lit(f" is not under {landing_root}"))))


_POSITION_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("_block", T.LongType()),
        T.StructField("_pos", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def _number_within_splits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """0-based position of each line within its (file, split) run, in scan order.

    A task reads its splits sequentially, so the lines of one split arrive as
    one contiguous run; the count carries across Arrow batches of the task.
    """
    last_key, carried = None, 0
    for pdf in batches:
        key = pdf["file_name"].astype(str) + "\u0000" + pdf["_block"].astype(str)
        starts = key != key.shift(1)
        if len(pdf):
            starts.iloc[0] = key.iloc[0] != last_key
        run = starts.cumsum()
        pos = pdf.groupby(run).cumcount().astype("int64")
        if len(pdf) and not starts.iloc[0]:
            pos[run == run.iloc[0]] += carried
        if len(pdf):
            last_key = key.iloc[-1]
            carried = int(pos.iloc[-1]) + 1
        yield pdf.assign(_pos=pos.values)[["file_name", "_block", "_pos", "line"]]


def raw_lines(text_scan: DataFrame, landing_root: str) -> DataFrame:
    """(file_name relative to the root, split start, line) of a line-mode ``text`` scan.

    Works on batch and streaming scans; line ends (LF or CRLF) are dropped.
    """
    return text_scan.select(
        _relative_name(landing_root).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.regexp_replace("value", "\r$", "").alias("line"),
    )


def number_lines(raw: DataFrame) -> DataFrame:
    """Numbered lines (file_name, line_no, line) from ``raw_lines`` of a batch scan.

    Files are read in splits, so a large upload file is spread over many tasks.
    Each line's number is the count of lines in the earlier splits of its file
    (a running sum over a one-row-per-split table) plus its position in its own
    split.
    """
    positioned = raw.mapInPandas(_number_within_splits, _POSITION_SCHEMA)
    per_split = positioned.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select("file_name", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return positioned.join(offsets, ["file_name", "_block"]).select(
        "file_name", (F.col("_before") + F.col("_pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def read_upload_files(spark: SparkSession, landing_root: str, pattern: str = "*.csv") -> DataFrame:
    """Lines of the CSV upload files under ``landing_root``, in the (file, line) layout."""
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).text(landing_root)
    return number_lines(raw_lines(files, landing_root))


def csv_scan_typed(uploads: DataFrame, with_file_name: bool = False) -> DataFrame:
    """Bronze rows of upload files read with the fixed reading schema, no inference.

    The first line of every file is skipped as its header, even when it holds
    data, and empty lines are skipped; nothing else is dropped or deduplicated.
    """
    keep = ["file_name"] if with_file_name else []
    return parse_reading_lines(data_lines(uploads), keep)


# Inferred types, from narrowest to widest: the first one every value fits wins.
_INFERENCE_ORDER = ["int", "double", "boolean", "timestamp", "string"]


def _fits(kind: str, c):
    if kind == "int":
        return c.rlike(INTEGER_TEXT_PATTERN) & c.try_cast("bigint").isNotNull()
    if kind == "double":
        return c.rlike(DECIMAL_TEXT_PATTERN) | c.isin("NaN", "nan", "inf", "-inf")
    if kind == "boolean":
        return F.lower(c).isin("true", "false")
    if kind == "timestamp":
        return c.rlike(TIMESTAMP_TEXT_PATTERN) & c.try_cast("timestamp_ntz").isNotNull()
    return F.lit(True)


def _cast(kind: str, c):
    if kind == "int":
        return c.try_cast("bigint")
    if kind == "double":
        return F.when(F.lower(c) == "nan", F.lit(float("nan"))).otherwise(c.try_cast("double"))
    if kind == "boolean":
        return parse_boolean(c)
    if kind == "timestamp":
        return parse_timestamp(c)
    return c


def header_names(uploads: DataFrame) -> list[str]:
    """Column names from the header line most files share (ties: smallest text)."""
    headers = (
        uploads.where(F.col("line_no") == HEADER_LINE_NO)
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("files"))
        .orderBy(F.desc("files"), "line")
        .limit(1)
        .collect()
    )
    if not headers:
        return []
    # One header line: split it with the same quote rules as the data.
    return [h.strip() for h in next(csv.reader([headers[0]["line"]]))]


def csv_scan_inferred(
    uploads: DataFrame,
    timestamp_cols: list[str] | None = None,
    names: list[str] | None = None,
) -> DataFrame:
    """Headed upload files read with each column's type inferred from its values.

    Every column gets the narrowest of bigint, double, boolean, timestamp and
    string that all its non-null values fit; columns named in ``timestamp_cols``
    are parsed as timestamps whatever they hold.  Inference is one distributed
    aggregate of per-type misfit counts; only that one small row reaches the
    driver, which then chooses the casts.
    """
    names = names or header_names(uploads) or list(READING_COLUMNS)
    timestamp_cols = set(timestamp_cols or [])
    lines = data_lines(uploads)
    fields = lines.select(split_line("line", names).alias("_f")).select("_f.*")
    checks = []
    for n in names:
        c = F.col(f"`{n}`")
        for kind in _INFERENCE_ORDER[:-1]:
            checks.append(F.count_if(c.isNotNull() & ~_fits(kind, c)).alias(f"{n}\u0001{kind}"))
    misfits = fields.agg(*checks).first().asDict()
    out = []
    for n in names:
        c = F.col(f"`{n}`")
        if n in timestamp_cols:
            out.append(parse_timestamp(c).alias(n))
            continue
        kind = next(
            k for k in _INFERENCE_ORDER if k == "string" or misfits[f"{n}\u0001{k}"] == 0
        )
        out.append(_cast(kind, c).alias(n))
    return fields.select(*out)
