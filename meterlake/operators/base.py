"""The gold base: addable measures per region, date and hour.

The readings are read once for it.  Its rows add up over hours, dates, regions and
batches of readings, so every gold table follows from this small table: the sums
and counts give totals and means, the squares the sample deviations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.calendar import reading_month, reading_weekday
from meterlake.functions.measures import agg_count, agg_count_true

KWH = "power_consumption"
KEYS = ["region", "date", "hour"]
MEASURES = ["voltage", "current", "power_factor", "temperature", "humidity", "rainfall", "wind_speed"]
ADDED = ["readings", "outages", "kwh_sum", "kwh_square_sum", *[f"{m}_{part}" for m in MEASURES for part in ("sum", "count")]]


def gold_base(silver: DataFrame) -> DataFrame:
    """One row per region, date and hour with clean readings."""
    aggs = [
        agg_count().alias("readings"),
        agg_count_true("outage_flag").cast("bigint").alias("outages"),
        F.sum(KWH).alias("kwh_sum"),
        F.sum(F.col(KWH) * F.col(KWH)).alias("kwh_square_sum"),
        F.min(KWH).alias("kwh_min"),
        F.max(KWH).alias("kwh_max"),
    ]
    for m in MEASURES:
        aggs += [F.coalesce(F.sum(m), F.lit(0.0)).alias(f"{m}_sum"), F.count(m).alias(f"{m}_count")]
    return silver.groupBy(*KEYS).agg(*aggs)


def _added(base: DataFrame, *keys: Column | str) -> DataFrame:
    return base.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ADDED], F.min("kwh_min").alias("kwh_min"), F.max("kwh_max").alias("kwh_max"))


def _total(measure: str) -> Column:
    """The sum; null where the group has no value."""
    return F.when(F.col(f"{measure}_count") > 0, F.col(f"{measure}_sum"))


def _mean(measure: str) -> Column:
    return F.try_divide(F.col(f"{measure}_sum"), F.col(f"{measure}_count").cast("double"))


def _mean_kwh() -> Column:
    return F.col("kwh_sum") / F.col("readings")


def _deviation() -> Column:
    """Sample deviation of the readings' consumption; null for a single reading."""
    squares = F.col("kwh_square_sum") - F.col("kwh_sum") * F.col("kwh_sum") / F.col("readings")
    return F.when(F.col("readings") > 1, F.sqrt(F.greatest(F.lit(0.0), F.try_divide(squares, (F.col("readings") - 1).cast("double")))))


def _month(base: DataFrame) -> DataFrame:
    return _added(base, "region", reading_month("date").alias("month"))


def monthly_consumption(base: DataFrame) -> DataFrame:
    """The monthly gold table."""
    return _month(base).select(
        "region",
        "month",
        F.col("kwh_sum").alias("total_kwh"),
        _mean_kwh().alias("avg_kwh"),
        _mean("temperature").alias("avg_temp"),
        _total("rainfall").alias("total_rain"),
        F.col("outages").alias("total_outages"),
        F.col("readings").alias("total_readings"),
        *[_mean(m).alias(f"avg_{m}") for m in ("voltage", "current", "power_factor", "humidity", "wind_speed")],
    )


def monthly_variability(base: DataFrame) -> DataFrame:
    """The monthly measures up to power factor, plus the sample deviation of consumption."""
    return _month(base).select(
        "region",
        "month",
        F.col("kwh_sum").alias("total_kwh"),
        _mean_kwh().alias("avg_kwh"),
        _mean("temperature").alias("avg_temp"),
        _total("rainfall").alias("total_rain"),
        F.col("outages").alias("total_outages"),
        F.col("readings").alias("total_readings"),
        *[_mean(m).alias(f"avg_{m}") for m in ("voltage", "current", "power_factor")],
        _deviation().alias("std_consumption"),
    )


def daily_consumption(base: DataFrame) -> DataFrame:
    """The daily gold table."""
    return _added(base, "region", "date").select(
        "region",
        "date",
        F.col("kwh_sum").alias("daily_total_kwh"),
        _mean_kwh().alias("daily_avg_kwh"),
        _mean("temperature").alias("daily_avg_temp"),
        _total("rainfall").alias("daily_total_rain"),
        F.col("outages").alias("daily_total_outages"),
        F.col("readings").alias("daily_total_readings"),
    )


def daily_extremes(base: DataFrame) -> DataFrame:
    """Daily totals with the largest and smallest single reading, keyed with the weekday."""
    return _added(base, "region", "date").select(
        "region",
        "date",
        reading_weekday("date").alias("day_of_week"),
        F.col("kwh_sum").alias("daily_total_kwh"),
        _mean_kwh().alias("daily_avg_kwh"),
        F.col("kwh_max").alias("daily_peak_kwh"),
        F.col("kwh_min").alias("daily_min_kwh"),
        _mean("temperature").alias("daily_avg_temp"),
    )


def hourly_patterns(base: DataFrame) -> DataFrame:
    """The hourly gold table, all dates pooled."""
    return _added(base, "region", "hour").select("region", "hour", _mean_kwh().alias("hourly_avg_kwh"), F.col("readings").alias("hourly_readings"))


def hourly_load_profile(base: DataFrame) -> DataFrame:
    """Mean, peak, count and sample deviation of consumption per region and hour of day."""
    return _added(base, "region", "hour").select(
        "region",
        "hour",
        _mean_kwh().alias("hourly_avg_kwh"),
        F.col("kwh_max").alias("hourly_peak_kwh"),
        F.col("readings").alias("hourly_readings"),
        _deviation().alias("hourly_std_kwh"),
    )
