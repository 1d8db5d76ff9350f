"""Approximate measures for large tables: distinct meters, quantiles and heavy meters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.measures import agg_count

KWH = "power_consumption"


def approx_distinct_meters(silver: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact readings and HyperLogLog++ distinct meters per region and month.

    The sketch is a fixed-size buffer per group, merged across tasks, so the
    cost does not grow with the number of meters.
    """
    return silver.groupBy("region", "month").agg(
        agg_count().alias("readings"),
        F.approx_count_distinct("meter_id", rsd).alias("approx_meters"),
    )


def consumption_quantiles(
    silver: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Exact readings and Greenwald-Khanna quantiles of reading size per region.

    Each value is an actual reading; its rank error is at most ``1 / accuracy``.
    """
    q = F.percentile_approx(KWH, list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return silver.groupBy("region").agg(agg_count().alias("readings"), q.alias("_q")).select(
        "region", "readings", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def approx_heavy_meters(readings: DataFrame, share: float = 0.01, slack: float = 0.05) -> DataFrame:
    """Meters holding at least ``share`` of all readings with a non-null meter id.

    Counts are combined per task before the shuffle (a hot meter becomes one
    row per task), so the step costs one row per meter and task; the total is a
    scalar subquery.  Meters within ``slack`` (relative) below the threshold
    are reported as well, which keeps the cut away from rounding noise.
    """
    keyed = readings.where(F.col("meter_id").isNotNull())
    total = keyed.agg(agg_count()).scalar()
    counts = keyed.groupBy("meter_id").agg(agg_count().alias("approx_readings"))
    cut = total * F.lit(share * (1.0 - slack))
    return counts.where(F.col("approx_readings") >= cut)
