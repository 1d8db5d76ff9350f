"""Load patterns over cleaned readings: weekday, season, peaks, trends and segments.

Inputs are silver frames carrying ``date``, ``hour`` and ``month`` columns where
needed (``silver_clean`` or ``silver_analysis``).  Windows here run over
gold-sized rows (one per region and day or month), never over raw readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.calendar import month_of_year, reading_weekday
from meterlake.functions.measures import agg_count, agg_count_true, agg_mean, agg_sum, rate

KWH = "power_consumption"


def weekly_pattern(silver: DataFrame) -> DataFrame:
    """Total, mean and count of readings per region and weekday (1 = Sunday)."""
    return (
        silver.withColumn("day_of_week", reading_weekday())
        .groupBy("region", "day_of_week")
        .agg(agg_sum(KWH).alias("total_kwh"), agg_mean(KWH).alias("avg_kwh"), agg_count().alias("readings"))
    )


def seasonal_pattern(silver: DataFrame) -> DataFrame:
    """The same per region and month of year (1-12), all years pooled, with mean temperature."""
    return (
        silver.withColumn("month_of_year", month_of_year())
        .groupBy("region", "month_of_year")
        .agg(
            agg_sum(KWH).alias("total_kwh"),
            agg_mean(KWH).alias("avg_kwh"),
            agg_mean("temperature").alias("avg_temp"),
            agg_count().alias("readings"),
        )
    )


def daily_peak_hour(silver: DataFrame) -> DataFrame:
    """For each region and day, the hour of largest total consumption (earliest on ties)."""
    hourly = silver.groupBy("region", "date", "hour").agg(F.sum(KWH).alias("hour_kwh"))
    best = F.max(F.struct(F.col("hour_kwh"), (-F.col("hour")).alias("neg_hour")))
    return (
        hourly.groupBy("region", "date")
        .agg(best.alias("best"), F.sum("hour_kwh").alias("day_total_kwh"))
        .select(
            "region",
            "date",
            (-F.col("best.neg_hour")).cast("int").alias("peak_hour"),
            F.col("best.hour_kwh").alias("peak_kwh"),
            "day_total_kwh",
        )
    )


def peak_demand_day(silver: DataFrame) -> DataFrame:
    """Each region's highest-consumption day (earliest on ties) and its number of days."""
    daily = silver.groupBy("region", "date").agg(F.sum(KWH).alias("day_kwh"))
    best = F.max(F.struct(F.col("day_kwh"), (-F.unix_date("date")).alias("neg_day")))
    return (
        daily.groupBy("region")
        .agg(best.alias("best"), agg_count().alias("days"))
        .select(
            "region",
            F.date_from_unix_date(-F.col("best.neg_day")).alias("peak_date"),
            F.col("best.day_kwh").alias("peak_day_kwh"),
            "days",
        )
    )


def rolling_daily_consumption(silver: DataFrame, days: int = 7) -> DataFrame:
    """Daily totals with the mean over the trailing ``days`` calendar days that have data."""
    daily = silver.groupBy("region", "date").agg(F.sum(KWH).alias("daily_total_kwh"))
    w = Window.partitionBy("region").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "region",
        "date",
        "daily_total_kwh",
        F.avg("daily_total_kwh").over(w).alias("rolling_7d_avg_kwh"),
        F.count(F.lit(1)).over(w).cast("int").alias("rolling_days"),
    )


def monthly_growth(silver: DataFrame) -> DataFrame:
    """Month-over-month change of each region's total; null without the month just before."""
    monthly = silver.groupBy("region", "month").agg(F.sum(KWH).alias("total_kwh"))
    month_start = F.to_date(F.concat(F.col("month"), F.lit("-01")))
    w = Window.partitionBy("region").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_total = F.lag("total_kwh").over(w)
    consecutive = F.date_format(F.add_months(month_start, -1), "yyyy-MM") == prev_month
    with_prev = monthly.withColumn("prev_total_kwh", F.when(consecutive, prev_total))
    return with_prev.withColumn(
        "growth", F.try_divide(F.col("total_kwh") - F.col("prev_total_kwh"), F.col("prev_total_kwh"))
    )


def load_balance(hourly: DataFrame) -> DataFrame:
    """Per region: peak and trough hour of the hourly mean curve and the load factor.

    Load factor = unweighted mean of the hourly means over peak.  Ties pick the
    earliest hour.
    """
    peak = F.max(F.struct(F.col("hourly_avg_kwh"), (-F.col("hour")).alias("neg_hour")))
    trough = F.min(F.struct(F.col("hourly_avg_kwh"), F.col("hour")))
    return hourly.groupBy("region").agg(
        peak.alias("p"), trough.alias("t"), F.avg("hourly_avg_kwh").alias("mean_kwh")
    ).select(
        "region",
        (-F.col("p.neg_hour")).cast("int").alias("peak_hour"),
        F.col("p.hourly_avg_kwh").alias("peak_kwh"),
        F.col("t.hour").cast("int").alias("trough_hour"),
        F.col("t.hourly_avg_kwh").alias("trough_kwh"),
        F.try_divide(F.col("mean_kwh"), F.col("p.hourly_avg_kwh")).alias("load_factor"),
    )


def segment_impact(silver: DataFrame, key: str) -> DataFrame:
    """Consumption and outage rate per value of ``key`` (null forms its own group)."""
    return silver.groupBy(key).agg(
        agg_sum(KWH).alias("total_kwh"),
        agg_mean(KWH).alias("avg_kwh"),
        agg_count().alias("readings"),
        rate(agg_count_true("outage_flag"), agg_count()).alias("outage_rate"),
    )


def urbanization_impact(silver: DataFrame) -> DataFrame:
    return segment_impact(silver, "urbanization_level")


def economic_activity_impact(silver: DataFrame) -> DataFrame:
    return segment_impact(silver, "economic_activity")


def weather_condition_impact(silver: DataFrame) -> DataFrame:
    return segment_impact(silver, "weather_condition")


def consumption_histogram(silver: DataFrame, width: float = 0.5, top_bin: int = 20) -> DataFrame:
    """Readings per region in fixed bins of ``width`` kWh; the last bin is open-ended."""
    b = F.least(F.floor(F.col(KWH) / F.lit(width)), F.lit(top_bin)).cast("int")
    return (
        silver.withColumn("bin", b)
        .groupBy("region", "bin")
        .agg(agg_count().alias("readings"))
        .select("region", "bin", (F.col("bin") * F.lit(width)).alias("bin_low"), "readings")
    )


def consumption_rollup(silver: DataFrame) -> DataFrame:
    """Totals by region and month, region subtotals and a grand total, labelled by level."""
    rolled = silver.rollup("region", "month").agg(
        agg_sum(KWH).alias("total_kwh"), agg_count().alias("readings"), F.grouping_id().alias("gid")
    )
    level = (
        F.when(F.col("gid") == 0, "region_month").when(F.col("gid") == 1, "region").otherwise("all")
    )
    return rolled.select(level.alias("level"), "region", "month", "total_kwh", "readings")


def late_arrival_report(clean: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per region and month: readings, readings landing over ``late_hours`` late, worst delay.

    ``clean`` holds clean rows with ``received_at`` and a ``month`` column.
    """
    delay_us = F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("received_at"))
    return (
        clean.withColumn("_delay_us", delay_us)
        .groupBy("region", "month")
        .agg(
            agg_count().alias("readings"),
            F.count_if(F.col("_delay_us") > F.lit(int(late_hours * 3600 * 1_000_000))).alias("late_readings"),
            (F.max("_delay_us") / F.lit(3600.0 * 1_000_000)).alias("max_delay_hours"),
        )
    )
