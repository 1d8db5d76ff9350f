"""Estimates for readings that arrived without a consumption."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.values import is_number
from meterlake.operators.conformed import KWH, uniform_meter
from meterlake.plans.lake import written_back


def missing_reading_estimates(readings: DataFrame) -> DataFrame:
    """``estimated_kwh`` for every meter and time whose rows all lack a consumption.

    Voltage, current and power factor tell the power drawn; the meter's other readings
    tell how much consumption it records per unit of power.  Where one of these is
    missing, the meter's mean at that hour of day stands in, then its mean overall, then
    the mean of all readings.  Estimates are never negative, and null only if no reading
    has a consumption.  Readings are summed per meter and hour of day before anything is
    joined, so a busy meter is 24 rows.
    """
    limit = float("inf")
    power = F.col("voltage") * F.col("current") * F.col("power_factor") / 1000
    rows = readings.where(F.col("meter_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        uniform_meter().alias("meter_id"),
        "timestamp",
        F.hour("timestamp").alias("hour"),
        F.when(is_number(KWH) & (F.abs(KWH) < limit), F.col(KWH)).alias("kwh"),
        is_number(KWH).alias("given"),
        F.when((power >= 0) & (power < limit), power).alias("power"),
    )
    both = F.col("power").isNotNull() & (F.col("kwh") > 0)
    sums = written_back(
        rows.where(F.col("kwh").isNotNull())
        .groupBy("meter_id", "hour")
        .agg(
            F.sum("kwh").alias("kwh"),
            F.count("kwh").alias("n"),
            F.sum(F.when(both, F.col("kwh"))).alias("kwh_with_power"),
            F.sum(F.when(both, F.col("power"))).alias("power"),
        ),
        "hourly-sums",
    )
    mean = F.try_divide(F.sum("kwh"), F.sum("n"))
    overall = sums.agg(mean).first()[0]
    hours = sums.groupBy("meter_id", "hour").agg(mean.alias("hour_mean"))
    meters = sums.groupBy("meter_id").agg(mean.alias("meter_mean"), F.try_divide(F.sum("kwh_with_power"), F.sum("power")).alias("kwh_per_power"))
    missing = rows.groupBy("meter_id", "timestamp", "hour").agg(F.max("given").alias("given"), F.avg("power").alias("power")).where(~F.col("given"))
    estimate = F.coalesce(F.col("power") * F.col("kwh_per_power"), "hour_mean", "meter_mean", F.lit(overall).cast("double"))
    return (
        missing.join(hours, ["meter_id", "hour"], "left")
        .join(meters, "meter_id", "left")
        .select("meter_id", "timestamp", F.when(estimate < 0, 0.0).otherwise(F.round(estimate, 6)).alias("estimated_kwh"))
    )
