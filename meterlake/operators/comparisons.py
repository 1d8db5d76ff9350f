"""Meters compared with their own past and with meters like them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.measures import agg_count
from meterlake.plans.lake import written_back

#: Differences of levels and of split errors below this share are rounding.
ROUNDING = 1e-9
#: Meters are ranked in steps of one in this many kWh; with means of six decimals a step has 10,000 values at most.
STEPS_PER_KWH = 100


def meter_level_shifts(daily: DataFrame, min_days: int = 7) -> DataFrame:
    """The day from which each meter's consumption ran on another level, and both levels.

    ``daily`` holds ``meter_id``, ``date``, ``total_kwh`` and ``readings``.  A day's level
    is the logarithm of its mean reading, so a doubling counts alike for small and large
    meters.  The days are split where the squared distances to the means of both parts
    are least (ties: the earliest day), each part of at least ``min_days`` days;
    ``explained`` is the share of the squared distances that the split removes.  Meters
    with fewer days or one level throughout give no row.  A task orders a meter's days,
    never its readings.
    """
    level = F.ln(F.col("total_kwh") / F.col("readings"))
    meter = Window.partitionBy("meter_id")
    earlier = meter.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        daily.select("meter_id", "date", level.alias("level"))
        .where(F.abs("level") < float("inf"))
        .select("*", F.avg("level").over(meter).alias("mean"), agg_count().over(meter).alias("n"))
        .withColumn("off", F.col("level") - F.col("mean"))
        .select(
            "*",
            F.sum(F.col("off") * F.col("off")).over(meter).alias("total"),
            (F.max("level").over(meter) - F.min("level").over(meter)).alias("spread"),
            agg_count().over(earlier).alias("n_before"),
            F.sum("off").over(earlier).alias("off_before"),
        )
    )
    n_after = F.col("n") - F.col("n_before")
    # Distances are taken from the meter's mean, so both parts' sums differ in sign only.
    removed = F.col("off_before") * F.col("off_before") * F.col("n") / (F.col("n_before") * n_after)
    splits = days.where((F.col("n_before") >= min_days) & (n_after >= min_days) & (F.col("spread") > ROUNDING)).select(
        "meter_id",
        F.col("date").alias("shift_date"),
        F.exp(F.col("mean") + F.col("off_before") / F.col("n_before")).alias("before_kwh"),
        F.exp(F.col("mean") - F.col("off_before") / n_after).alias("after_kwh"),
        (removed / F.col("total")).alias("explained"),
    )
    best = splits.withColumn("best", F.max("explained").over(meter)).where(F.col("explained") >= F.col("best") - ROUNDING)
    found = best.groupBy("meter_id").agg(F.min(F.struct("shift_date", "before_kwh", "after_kwh", "explained")).alias("split"))
    return found.select("meter_id", "split.*")


def meter_peer_comparison(conformed: DataFrame) -> DataFrame:
    """Each meter's mean reading beside those of its peers: the meters of its region, urbanisation level and economic activity.

    Reads conformed readings above zero.  A meter's level and activity are the ones that
    most of its readings give (ties: the smallest text; null if none does), and null
    equals null.  ``lower_share`` is the share of peers with a smaller mean.  A group of
    peers may hold a large part of all meters, so equal means are counted first and
    ranked in small steps of consumption; no task holds a group.
    """
    meters = conformed.where(F.col("power_consumption") > 0).groupBy("meter_id", "region").agg(
        F.mode("urbanization_level", True).alias("urbanization_level"),
        F.mode("economic_activity", True).alias("economic_activity"),
        F.round(F.avg("power_consumption"), 6).alias("avg_kwh"),
    )
    # A struct is never null itself, so meters without a level or activity meet as well.
    meters = written_back(meters.withColumn("like", F.struct("region", "urbanization_level", "economic_activity")), "meter-means")
    step = F.floor(F.col("avg_kwh") * STEPS_PER_KWH)
    means = meters.groupBy("like", "avg_kwh").agg(agg_count().alias("n")).withColumn("step", step)
    group, before = Window.partitionBy("like"), (Window.unboundedPreceding, -1)
    steps = means.groupBy("like", "step").agg(F.sum("n").alias("n")).select(
        "like",
        "step",
        F.sum("n").over(group).alias("peers"),
        F.coalesce(F.sum("n").over(group.orderBy("step").rowsBetween(*before)), F.lit(0)).alias("in_lower_steps"),
    )
    in_step = F.sum("n").over(Window.partitionBy("like", "step").orderBy("avg_kwh").rowsBetween(*before))
    ranked = written_back(
        means.join(steps, ["like", "step"]).select(
            "like", "avg_kwh", "n", "peers", (F.col("in_lower_steps") + F.coalesce(in_step, F.lit(0))).alias("lower")
        ),
        "ranked-means",
    )
    at = lambda place: F.max(F.when((F.col("lower") <= place) & (place < F.col("lower") + F.col("n")), F.col("avg_kwh")))
    middle = ranked.groupBy("like").agg(
        ((at(F.floor((F.col("peers") - 1) / 2)) + at(F.floor(F.col("peers") / 2))) / 2).alias("peer_median_kwh")
    )
    return (
        meters.join(ranked.drop("n"), ["like", "avg_kwh"])
        .join(middle, "like")
        .select(
            "meter_id",
            "region",
            "urbanization_level",
            "economic_activity",
            "avg_kwh",
            "peers",
            "peer_median_kwh",
            F.try_divide("avg_kwh", "peer_median_kwh").alias("kwh_ratio"),
            (F.col("lower") / F.col("peers")).alias("lower_share"),
        )
    )
