"""Outages of whole areas: hours in which many meters of a region are out together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.measures import agg_count
from meterlake.functions.values import is_true
from meterlake.operators.conformed import uniform_meter
from meterlake.operators.quality import normalize_region_text
from meterlake.plans.lake import written_back


def area_outages(readings: DataFrame, min_meters: int = 2, min_share: float = 0.1) -> DataFrame:
    """Unbroken runs of hours in which at least ``min_meters`` meters of a region, and ``min_share`` of those reporting, are out.

    A meter reports in a clock hour if it has a row there, and is out if any of these
    rows flags an outage.  Rows without meter, time or region are left out; spellings of
    a region count as one.  Meters are counted per region and hour; only these counts,
    one row an hour, are put in order.  Which meters were out is then looked up from the
    flagged readings alone.
    """
    known = readings.where(F.col("meter_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("region").isNotNull())
    forms = written_back(
        known.select("region").distinct().withColumn("area", normalize_region_text("region")), "region-forms"
    )
    rows = known.join(forms, "region").select(
        "area",
        F.date_trunc("hour", F.col("timestamp")).cast("timestamp_ntz").alias("hour"),
        uniform_meter().alias("meter"),
        is_true("outage_flag").alias("out"),
    )
    reporting = rows.groupBy("area", "hour", "meter").agg(F.max("out").alias("out"))
    hit = (
        reporting.groupBy("area", "hour")
        .agg(F.count_if("out").alias("n_out"), agg_count().alias("n"))
        .withColumn("share", F.col("n_out") / F.col("n"))
        .where((F.col("n_out") >= min_meters) & (F.col("share") >= min_share))
    )
    in_order = Window.partitionBy("area").orderBy("hour")
    one_hour = F.make_dt_interval(hours=F.lit(1))
    begins = F.when(F.coalesce(F.lag("hour").over(in_order) + one_hour != F.col("hour"), F.lit(True)), F.col("hour"))
    hit = written_back(
        hit.withColumn("begins", begins).select("area", "hour", "share", F.max("begins").over(in_order).alias("outage_start")), "hit-hours"
    )
    runs = hit.groupBy("area", "outage_start").agg((F.max("hour") + one_hour).alias("outage_end"), F.max("share").alias("peak_share"))
    out = rows.where("out").join(hit, ["area", "hour"]).select("area", "outage_start", "meter").distinct()
    reach = out.groupBy("area", "outage_start").agg(agg_count().alias("meters_out"))
    return runs.join(reach, ["area", "outage_start"]).select(
        F.col("area").alias("region"), "outage_start", "outage_end", "meters_out", "peak_share"
    )
