"""Gold aggregates of cleaned readings, keyed by region and a calendar key.

Inputs are silver frames (see ``operators.cleaning``); every measure is a
built-in aggregate, so each table is one partial-plus-final hash aggregation
with a single shuffle of at most one row per key and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.calendar import reading_month
from meterlake.functions.measures import (
    agg_corr,
    agg_count,
    agg_count_true,
    agg_mean,
    agg_stddev,
    agg_sum,
    agg_sum_or_zero,
)

KWH = "power_consumption"


def monthly_consumption(silver: DataFrame) -> DataFrame:
    """Per region and month: consumption, weather, outage and power-quality measures."""
    return silver.groupBy("region", "month").agg(
        agg_sum(KWH).alias("total_kwh"),
        agg_mean(KWH).alias("avg_kwh"),
        agg_mean("temperature").alias("avg_temp"),
        agg_sum("rainfall").alias("total_rain"),
        agg_count_true("outage_flag").alias("total_outages"),
        agg_count().alias("total_readings"),
        agg_mean("voltage").alias("avg_voltage"),
        agg_mean("current").alias("avg_current"),
        agg_mean("power_factor").alias("avg_power_factor"),
        agg_mean("humidity").alias("avg_humidity"),
        agg_mean("wind_speed").alias("avg_wind_speed"),
    )


def monthly_variability(silver: DataFrame) -> DataFrame:
    """The monthly measures up to power factor, plus the sample deviation of consumption."""
    return silver.groupBy("region", "month").agg(
        agg_sum(KWH).alias("total_kwh"),
        agg_mean(KWH).alias("avg_kwh"),
        agg_mean("temperature").alias("avg_temp"),
        agg_sum("rainfall").alias("total_rain"),
        agg_count_true("outage_flag").alias("total_outages"),
        agg_count().alias("total_readings"),
        agg_mean("voltage").alias("avg_voltage"),
        agg_mean("current").alias("avg_current"),
        agg_mean("power_factor").alias("avg_power_factor"),
        agg_stddev(KWH).alias("std_consumption"),
    )


def monthly_summary(basic_silver: DataFrame) -> DataFrame:
    """Basic monthly summary over basic silver, zero and negative readings included.

    Rain of a month without any rain value is 0 rather than null.
    """
    return basic_silver.withColumn("month", reading_month()).groupBy("region", "month").agg(
        agg_sum(KWH).alias("total_kwh"),
        agg_mean(KWH).alias("avg_kwh"),
        agg_mean("temperature").alias("avg_temp"),
        agg_sum_or_zero("rainfall").alias("total_rain"),
        agg_count_true("outage_flag").alias("total_outages"),
    )


def daily_consumption(silver: DataFrame) -> DataFrame:
    """Per region and calendar date: consumption, temperature, rain and outage counts."""
    return silver.groupBy("region", "date").agg(
        agg_sum(KWH).alias("daily_total_kwh"),
        agg_mean(KWH).alias("daily_avg_kwh"),
        agg_mean("temperature").alias("daily_avg_temp"),
        agg_sum("rainfall").alias("daily_total_rain"),
        agg_count_true("outage_flag").alias("daily_total_outages"),
        agg_count().alias("daily_total_readings"),
    )


def daily_extremes(silver: DataFrame) -> DataFrame:
    """Daily totals with the largest and smallest single reading, keyed with the weekday."""
    return silver.groupBy("region", "date", "day_of_week").agg(
        agg_sum(KWH).alias("daily_total_kwh"),
        agg_mean(KWH).alias("daily_avg_kwh"),
        F.max(KWH).alias("daily_peak_kwh"),
        F.min(KWH).alias("daily_min_kwh"),
        agg_mean("temperature").alias("daily_avg_temp"),
    )


def hourly_patterns(silver: DataFrame) -> DataFrame:
    """Mean consumption per region and hour of day, all dates pooled."""
    return silver.groupBy("region", "hour").agg(
        agg_mean(KWH).alias("hourly_avg_kwh"),
        agg_count().alias("hourly_readings"),
    )


def hourly_load_profile(silver: DataFrame) -> DataFrame:
    """Mean, peak, count and sample deviation of consumption per region and hour of day."""
    return silver.groupBy("region", "hour").agg(
        agg_mean(KWH).alias("hourly_avg_kwh"),
        F.max(KWH).alias("hourly_peak_kwh"),
        agg_count().alias("hourly_readings"),
        agg_stddev(KWH).alias("hourly_std_kwh"),
    )


def weather_correlation(silver: DataFrame) -> DataFrame:
    """Reading-level Pearson correlation of consumption with each weather measure."""
    return silver.groupBy("region").agg(
        agg_corr(KWH, "temperature").alias("temp_correlation"),
        agg_corr(KWH, "humidity").alias("humidity_correlation"),
        agg_corr(KWH, "rainfall").alias("rainfall_correlation"),
        agg_corr(KWH, "wind_speed").alias("wind_correlation"),
    )
