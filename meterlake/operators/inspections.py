"""Field inspection labels: verdict normalisation, re-submission collapse, monthly outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.measures import agg_count
from meterlake.plans.lake import written_back

INSPECTION_COLUMNS = [
    "inspection_id",
    "meter_id",
    "inspected_at",
    "inspector_code",
    "verdict",
    "estimated_loss_kwh",
    "notes",
]

# Verdicts after normalisation; every verdict but the first marks a faulty meter.
NO_ISSUE = "no_issue"
FAULT_VERDICTS = ["tampering", "meter_fault", "wiring_fault"]


def normalize_verdict(col: str = "verdict"):
    """Trimmed, lower-cased, spaces turned into underscores; null stays null."""
    return F.replace(F.lower(F.trim(F.col(col))), F.lit(" "), F.lit("_"))


def inspection_clean(inspections: DataFrame) -> DataFrame:
    """One row per (meter, visit time): the form with the smallest id, verdict normalised."""
    row = F.struct(*[F.col(c) for c in INSPECTION_COLUMNS])
    kept = inspections.groupBy("meter_id", "inspected_at").agg(
        F.min_by(row, F.col("inspection_id")).alias("_row")
    )
    return kept.select(*[F.col(f"_row.{c}").alias(c) for c in INSPECTION_COLUMNS]).withColumn(
        "verdict", normalize_verdict()
    )


def inspection_summary(clean: DataFrame) -> DataFrame:
    """Per month and verdict (null reported as 'pending'): forms, meters and estimated loss."""
    return (
        clean.withColumn("month", F.date_format("inspected_at", "yyyy-MM"))
        .withColumn("verdict", F.coalesce(F.col("verdict"), F.lit("pending")))
        .groupBy("month", "verdict")
        .agg(
            agg_count().alias("inspections"),
            F.count_distinct("meter_id").alias("meters"),
            F.sum(F.nanvl("estimated_loss_kwh", F.lit(None).cast("double"))).alias("total_loss_kwh"),
        )
    )


#: Days of a time bucket in which readings and inspection periods meet.
BUCKET_DAYS = 15


def inspection_impact(clean: DataFrame, readings: DataFrame, days: int = 90) -> DataFrame:
    """Each inspected meter's mean consumption in the ``days`` before and after the visit.

    ``clean`` are collapsed forms, ``readings`` clean readings.  A period is listed in
    every time bucket that it touches, so readings meet it by equal meter and bucket:
    each reading counts for all periods that hold it, and a busy meter's readings are
    spread over its buckets.
    """
    span = F.make_dt_interval(days=F.lit(days))
    bucket = lambda time: F.floor(F.datediff(time, F.lit("2000-01-01").cast("date")) / BUCKET_DAYS)
    visits = clean.select("inspection_id", "meter_id", "inspected_at", "verdict")
    periods = written_back(
        visits.select("inspection_id", "meter_id", "inspected_at", F.explode(F.sequence(bucket(F.col("inspected_at") - span), bucket(F.col("inspected_at") + span))).alias("bucket")),
        "inspection-periods",
    )
    used = readings.select("meter_id", "timestamp", F.col("power_consumption").alias("kwh"), bucket(F.col("timestamp")).alias("bucket"))
    before = (F.col("timestamp") < F.col("inspected_at")) & (F.col("timestamp") >= F.col("inspected_at") - span)
    after = (F.col("timestamp") >= F.col("inspected_at")) & (F.col("timestamp") < F.col("inspected_at") + span)
    sides = (("before", before), ("after", after))
    found = (
        used.join(periods, ["meter_id", "bucket"])
        .where(before | after)
        .groupBy("inspection_id")
        .agg(*[m for side, held in sides for m in (F.count_if(held).alias(f"{side}_readings"), F.avg(F.when(held, F.col("kwh"))).alias(f"{side}_avg_kwh"))])
    )
    return visits.join(found, "inspection_id", "left").select(
        *visits.columns,
        F.coalesce("before_readings", F.lit(0)).cast("bigint").alias("before_readings"),
        "before_avg_kwh",
        F.coalesce("after_readings", F.lit(0)).cast("bigint").alias("after_readings"),
        "after_avg_kwh",
        F.try_divide("after_avg_kwh", "before_avg_kwh").alias("kwh_ratio"),
    )
