"""Publishing jobs: reruns, partition sync, views against their DataFrame versions, merges, exports."""

import os

from pyspark.sql import functions as F

from meterlake import jobs
from meterlake.operators import cleaning, gold, reports
from meterlake.plans import analysis, incremental, medallion
from meterlake.plans.lake import Lake
from meterlake.sources import tables
from tests.support import assert_same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_full_refresh_twice_gives_the_same_tables(spark, sf0001, scratch):
    lake = Lake(os.path.join(scratch, "lake"), "ml_refresh")
    uploads = tables.read_uploads(spark, sf0001)
    first = {r.layer: r.row_count for r in medallion.full_refresh(spark, uploads, lake).collect()}
    perf1 = rows(spark.table(lake.table("gold", "regional_performance")))
    second = {r.layer: r.row_count for r in medallion.full_refresh(spark, uploads, lake).collect()}
    perf2 = rows(spark.table(lake.table("gold", "regional_performance")))
    assert first == second
    assert list(first) == ["bronze", "silver", "gold_monthly", "gold_daily", "gold_hourly"]
    assert perf1 == perf2 and len(perf1) > 0


def test_views_equal_their_dataframe_versions(spark, sf001, scratch):
    lake = Lake(os.path.join(scratch, "lake"), "ml_views")
    silver = cleaning.silver_clean(tables.read_readings(spark, sf001))
    published = medallion.publish_gold(spark, silver, lake)
    views = medallion.publish_views(spark, lake)
    monthly, hourly = published["monthly_consumption"], published["hourly_patterns"]
    # The published tables come from the gold base; only the order of additions differs.
    assert_same_rows(rows(monthly), rows(gold.monthly_consumption(silver)), rel=1e-12, digits=9)
    assert_same_rows(rows(hourly), rows(gold.hourly_patterns(silver)), rel=1e-12, digits=9)
    assert rows(views["regional_performance"]) == rows(reports.regional_performance(monthly))
    assert_same_rows(rows(views["weather_impact"]), rows(reports.weather_impact(monthly)))
    assert [r.month for r in views["weather_impact"].collect()] == sorted(r.month for r in views["weather_impact"].collect())
    assert rows(views["peak_hours"]) == rows(reports.peak_hours(hourly))
    assert dict(published["hourly_patterns"].dtypes)["hourly_readings"] == "bigint"


def test_silver_rerun_with_fewer_months_drops_the_missing_month(spark, sf0001, scratch):
    lake = Lake(os.path.join(scratch, "lake"), "ml_shrink")
    readings = tables.read_readings(spark, sf0001).where(F.col("timestamp") < F.lit("2025-04-01").cast("timestamp_ntz"))
    medallion.publish_silver(spark, readings, lake)
    name = lake.table("silver", "cleaned_data")
    months = {r.month for r in spark.table(name).select("month").distinct().collect()}
    assert months == {"2025-01", "2025-02", "2025-03"}
    fewer = readings.where(F.col("timestamp") < F.lit("2025-03-01").cast("timestamp_ntz"))
    medallion.publish_silver(spark, fewer, lake)
    after = {r.month for r in spark.table(name).select("month").distinct().collect()}
    assert after == {"2025-01", "2025-02"}
    parts = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    assert not any("2025-03" in p for p in parts)
    path = lake.path("silver", "cleaned_data")
    assert not any("2025-03" in d for d in os.listdir(os.path.join(path, "year=2025")))


def test_incremental_merge_equals_full_and_replay_is_harmless(spark, sf001, scratch):
    readings = tables.read_readings(spark, sf001)
    path = os.path.join(scratch, "monthly")
    days = incremental.arrival_days(readings)
    cut = days[len(days) // 2]
    arrival = F.to_date("received_at")
    incremental.merge_days(spark, path, readings.where(arrival <= F.lit(cut)))
    later = days[len(days) // 2 + 1 : len(days) // 2 + 4]
    for day in later:
        incremental.merge_batch(spark, path, readings, day)
    before = rows(incremental.read_monthly(spark, path))
    incremental.merge_batch(spark, path, readings, later[-1])
    assert_same_rows(rows(incremental.read_monthly(spark, path)), before, rel=1e-12)
    # Replaying an older multi-day span is harmless too: each day's part is replaced by itself.
    incremental.merge_days(spark, path, readings.where(arrival <= F.lit(later[0])))
    assert_same_rows(rows(incremental.read_monthly(spark, path)), before, rel=1e-12)
    assert incremental.last_merged_day(spark, path) == later[-1]
    final = incremental.incremental_refresh(spark, readings, path)
    assert_same_rows(rows(final), rows(jobs.monthly_consumption(spark, sf001)), rel=1e-9)


def test_readings_landing_later_on_a_merged_day_are_not_lost(spark, sf0001, scratch):
    readings = tables.read_readings(spark, sf0001)
    path = os.path.join(scratch, "half-day")
    busiest = readings.groupBy(F.to_date("received_at").alias("d")).count().orderBy(F.desc("count"), "d").first()["d"]
    noon = F.lit(busiest).cast("timestamp_ntz") + F.expr("INTERVAL 12 HOURS")
    incremental.incremental_refresh(spark, readings.where(F.col("received_at") < noon), path)
    final = incremental.incremental_refresh(spark, readings, path)
    assert_same_rows(rows(final), rows(jobs.monthly_consumption(spark, sf0001)), rel=1e-9)


def test_one_job_fold_equals_day_by_day(spark, sf0001, scratch):
    readings = tables.read_readings(spark, sf0001)
    at_once = incremental.incremental_refresh(spark, readings, os.path.join(scratch, "a"))
    days = incremental.arrival_days(readings)
    path = os.path.join(scratch, "b")
    for day in days[:8]:
        incremental.merge_batch(spark, path, readings, day)
    stepwise = incremental.incremental_refresh(spark, readings, path)
    assert_same_rows(rows(stepwise), rows(at_once), rel=1e-9)
    assert_same_rows(rows(at_once), rows(jobs.monthly_consumption(spark, sf0001)), rel=1e-9)


def test_export_reports_failures_and_writes_csv_and_parquet(spark, sf0001, scratch):
    frames = analysis.analysis_frames(cleaning.silver_analysis(tables.read_readings(spark, sf0001)))
    results = analysis.gold_export(frames, os.path.join(scratch, "out"))
    assert all(r.ok for r in results)
    assert {(r.table_name, r.format) for r in results} == {
        ("monthly_variability", "csv"), ("monthly_variability", "parquet"),
        ("daily_extremes", "csv"), ("daily_extremes", "parquet"),
        ("hourly_load_profile", "csv"), ("hourly_load_profile", "parquet"),
        ("weather_correlation", "csv"),
    }
    back = spark.read.option("header", "true").csv(os.path.join(scratch, "out", "csv", "monthly_variability"))
    assert back.count() == frames["monthly_variability"].count()
    blocker = os.path.join(scratch, "blocked")
    with open(blocker, "w") as fh:
        fh.write("a file where a folder is needed")
    failed = analysis.gold_export({"daily_extremes": frames["daily_extremes"]}, blocker)
    assert failed and not any(r.ok for r in failed) and all(r.error for r in failed)


def test_basic_medallion_writes_both_layers(spark, sf0001, scratch):
    root = os.path.join(scratch, "basic")
    summary = medallion.basic_medallion(spark, tables.read_readings(spark, sf0001), root)
    assert summary.count() > 0
    assert os.path.isdir(os.path.join(root, "silver", "basic"))
    assert os.path.isdir(os.path.join(root, "gold", "monthly_summary"))
