"""Incremental upkeep of the monthly gold table: each arrival day's readings are folded
in by upsert instead of a full recomputation.

The table stores mergeable components (sums and non-null counts) per region, month
and arrival day, partitioned by arrival day.  Merging a day replaces that day's part
and no other, so a day can be merged again when more of its readings have landed, and
replaying a batch, or redoing one that failed halfway, leaves the table unchanged.
Reading adds up the parts: one small row per region, month and arrival day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.calendar import reading_month
from meterlake.functions.measures import agg_count, agg_count_true
from meterlake.operators import cleaning
from meterlake.sources.tables import is_missing_path_error

# Measures kept as (sum, non-null count) pairs; the mean or total is derived on read.
MEAN_MEASURES = {
    "avg_temp": "temperature",
    "avg_voltage": "voltage",
    "avg_current": "current",
    "avg_power_factor": "power_factor",
    "avg_humidity": "humidity",
    "avg_wind_speed": "wind_speed",
}
SUM_COMPONENTS = ["kwh_sum", "kwh_n", "rain_sum", "rain_n", "outages", "readings"] + [
    f"{m}_{part}" for m in MEAN_MEASURES for part in ("sum", "n")
]


def batch_components(silver: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Mergeable monthly components of silver rows, per region and month (and ``extra_keys``)."""
    aggs = [
        F.sum("power_consumption").alias("kwh_sum"),
        F.count("power_consumption").alias("kwh_n"),
        F.sum("rainfall").alias("rain_sum"),
        F.count("rainfall").alias("rain_n"),
        agg_count_true("outage_flag").alias("outages"),
        agg_count().alias("readings"),
    ]
    for measure, source in MEAN_MEASURES.items():
        aggs += [F.sum(source).alias(f"{measure}_sum"), F.count(source).alias(f"{measure}_n")]
    return silver.groupBy("region", "month", *(extra_keys or [])).agg(*aggs)


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        # A table that only empty batches have been merged into has no files to tell its columns.
        if is_missing_path_error(err) or err.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def merge_days(spark: SparkSession, table_path: str, readings: DataFrame) -> None:
    """Puts the parts of one or more arrival days into the table, in place of their earlier parts.

    ``readings`` holds everything that has landed on each of its arrival days so far.
    """
    silver = cleaning.normalize_values(cleaning.clean_rows(readings)).withColumns(
        {"month": reading_month(), "arrival_day": F.to_date("received_at")}
    )
    (
        batch_components(silver, extra_keys=["arrival_day"])
        .repartition("arrival_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("arrival_day")
        .parquet(table_path)
    )


def merge_batch(spark: SparkSession, table_path: str, readings: DataFrame, batch_day: dt.date) -> None:
    """Folds one arrival day's readings into the monthly table."""
    merge_days(spark, table_path, readings.where(F.to_date("received_at") == F.lit(batch_day)))


def last_merged_day(spark: SparkSession, table_path: str) -> dt.date | None:
    """The latest arrival day in the table; more of its readings may land later."""
    current = _read(spark, table_path)
    return None if current is None else current.agg(F.max("arrival_day")).first()[0]


def _empty_parts(spark: SparkSession) -> DataFrame:
    """An empty table of components, for a table no batch has written yet."""
    from meterlake.schema import LANDED_SCHEMA

    return batch_components(cleaning.clean_rows(spark.createDataFrame([], LANDED_SCHEMA)).withColumn("month", reading_month()))


def read_monthly(spark: SparkSession, table_path: str) -> DataFrame:
    """The monthly gold table (same columns as the full recomputation) from its components."""
    t = _read(spark, table_path)
    if t is None:
        t = _empty_parts(spark)
    t = t.groupBy("region", "month").agg(*[F.sum(c).alias(c) for c in SUM_COMPONENTS])

    def mean(prefix: str) -> Column:
        return F.try_divide(F.col(f"{prefix}_sum"), F.col(f"{prefix}_n").cast("double"))

    return t.select(
        "region",
        "month",
        F.col("kwh_sum").alias("total_kwh"),
        F.try_divide(F.col("kwh_sum"), F.col("kwh_n").cast("double")).alias("avg_kwh"),
        mean("avg_temp").alias("avg_temp"),
        F.col("rain_sum").alias("total_rain"),
        F.col("outages").cast("bigint").alias("total_outages"),
        F.col("readings").cast("bigint").alias("total_readings"),
        mean("avg_voltage").alias("avg_voltage"),
        mean("avg_current").alias("avg_current"),
        mean("avg_power_factor").alias("avg_power_factor"),
        mean("avg_humidity").alias("avg_humidity"),
        mean("avg_wind_speed").alias("avg_wind_speed"),
    )


def arrival_days(readings: DataFrame) -> list[dt.date]:
    """Distinct arrival days, oldest first (one small row per day)."""
    return [r[0] for r in readings.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").collect()]


def incremental_refresh(spark: SparkSession, readings: DataFrame, table_path: str) -> DataFrame:
    """Merges every arrival day from the table's latest one on, that day included, and returns the monthly table.

    The latest day is merged again because readings may have landed on it since;
    only readings from that day on are scanned.
    """
    latest = last_merged_day(spark, table_path)
    merge_days(spark, table_path, readings if latest is None else readings.where(F.col("received_at") >= F.lit(latest)))
    return read_monthly(spark, table_path)
