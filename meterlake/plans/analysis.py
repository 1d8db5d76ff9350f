"""The analysis run: clean, aggregate, export, then headline figures and rankings.

The four aggregates are written once; the headline figures are computed from
the written monthly and hourly tables, so no aggregate runs twice and nothing
is collected to the driver.
"""

from __future__ import annotations

import logging
import posixpath
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meterlake.operators import base, gold, reports
from meterlake.plans.concurrent import run_all
from meterlake.plans.lake import written_back
from meterlake.sources import sinks


def analysis_frames(silver: DataFrame) -> dict[str, DataFrame]:
    """The four analysis aggregates over analysis-side silver.

    Three follow from the gold base, which is written first, so they do not read the readings again.
    """
    measures = written_back(base.gold_base(silver), "gold-base")
    return {
        "monthly_variability": base.monthly_variability(measures),
        "daily_extremes": base.daily_extremes(measures),
        "hourly_load_profile": base.hourly_load_profile(measures),
        "weather_correlation": gold.weather_correlation(silver),
    }


# Aggregates exported as CSV only; all others go out as CSV and Parquet.
CSV_ONLY = {"weather_correlation"}

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)


@dataclass
class ExportResult:
    table_name: str
    format: str
    path: str
    ok: bool
    error: str | None


def _export_one(name: str, df: DataFrame, root: str) -> list[ExportResult]:
    """Parquet (unless CSV-only) then CSV from the written Parquet; every attempt recorded."""
    results = []
    source = df
    formats = ["csv"] if name in CSV_ONLY else ["parquet", "csv"]
    for fmt in formats:
        path = posixpath.join(root.rstrip("/"), fmt, name)
        try:
            if fmt == "parquet":
                sinks.parquet_sink(df, path)
                source = df.sparkSession.read.parquet(path)
            else:
                sinks.csv_sink(source, path)
            results.append(ExportResult(name, fmt, path, True, None))
        except Exception as err:  # reported to the caller, never swallowed
            results.append(ExportResult(name, fmt, path, False, f"{type(err).__name__}: {err}"))
    return results


def gold_export(frames: dict[str, DataFrame], root: str) -> list[ExportResult]:
    """Writes each frame as Parquet (unless CSV-only) and as CSV with a header.

    The CSV copy is made from the written Parquet, so each aggregate is
    computed once; the frames are exported concurrently.  Every export is
    attempted; a failure is recorded with its message instead of stopping the
    others or being hidden.
    """
    outcomes = run_all({name: partial(_export_one, name, df, root) for name, df in frames.items()})
    results = []
    for name in frames:
        outcome = outcomes[name]
        if isinstance(outcome, BaseException):
            results.append(ExportResult(name, "any", root, False, f"{type(outcome).__name__}: {outcome}"))
        else:
            results.extend(outcome)
    return results


log = logging.getLogger(__name__)


def log_failed_exports(report: DataFrame) -> int:
    """Logs every failed export of an export report (a handful of rows); returns how many."""
    failed = report.where(~report.ok).collect()
    for row in failed:
        log.error("export of %s as %s to %s failed: %s", row.table_name, row.format, row.path, row.error)
    return len(failed)


def export_report(spark: SparkSession, results: list[ExportResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.table_name, r.format, r.path, r.ok, r.error) for r in results], EXPORT_SCHEMA
    )


def analysis_report(spark: SparkSession, silver: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Runs the analysis: exports the aggregates and returns (headline figures, export report).

    Headline rows are ``(item, rank, label, value)``: total consumption, the
    unweighted mean of monthly means, the top five regions and the top three
    hours of the mean regional load curve.
    """
    frames = analysis_frames(silver)
    results = gold_export(frames, root)
    written = {r.table_name: r.path for r in results if r.ok and r.format == "parquet"}

    def published(name: str) -> DataFrame:
        return spark.read.parquet(written[name]) if name in written else frames[name]

    monthly, hourly = published("monthly_variability"), published("hourly_load_profile")
    return reports.headline_figures(monthly, hourly), export_report(spark, results)
