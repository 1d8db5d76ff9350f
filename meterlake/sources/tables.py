"""Scans of the landed tables by path or catalog name."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from meterlake.schema import READING_COLUMNS
from meterlake.sources import catalog
from meterlake.sources.csv_uploads import csv_scan_typed

READINGS = "meter_readings"
UPLOADS = "reading_uploads"
INSPECTIONS = "meter_inspections"


def table_path(data_dir: str, name: str) -> str:
    """Location of the Parquet dataset ``name`` under ``data_dir``."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Reads a Parquet dataset; filters and projections on the result reach the scan."""
    return spark.read.parquet(path)


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return parquet_scan(spark, table_path(data_dir, name))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, READINGS)


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, UPLOADS)


def read_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, INSPECTIONS)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Reads a catalog table or view."""
    return spark.table(name)


def is_missing_path_error(err: AnalysisException) -> bool:
    return (err.getCondition() or "") == "PATH_NOT_FOUND"


def table_or_csv_scan(
    spark: SparkSession,
    source: str,
    uploads: Callable[[], DataFrame],
) -> DataFrame:
    """Readings from a table when it exists, else parsed from the raw CSV upload lines.

    ``source`` is a catalog name or a dataset path.  Only a missing table leads
    to the fallback; any other failure is raised.  Both paths stay distributed:
    the fallback parses the upload lines on the executors.
    """
    if "/" not in source and catalog.table_exists(spark, source):
        return table_scan(spark, source).select(*READING_COLUMNS)
    if "/" in source:
        try:
            return parquet_scan(spark, source).select(*READING_COLUMNS)
        except AnalysisException as err:
            if not is_missing_path_error(err):
                raise
    return csv_scan_typed(uploads())
