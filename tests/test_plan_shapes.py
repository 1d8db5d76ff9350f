"""Physical plans: filters and projections reach the scan, no pair-producing joins."""

import contextlib
import io

import pytest

from meterlake import jobs
from meterlake.operators import cleaning, conformed, meters
from meterlake.plans import medallion
from meterlake.plans.lake import Lake
from meterlake.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_clean_filter_and_projection_reach_the_scan(spark, sf001):
    plan = formatted(jobs.hourly_patterns(spark, sf001))
    pushed = plan.split("PushedFilters: ")[1].split("\n")[0]
    for f in ["IsNotNull(timestamp)", "IsNotNull(region)", "IsNotNull(power_consumption)", "GreaterThan(power_consumption,0.0)"]:
        assert f in pushed
    assert "ReadSchema: struct<timestamp:timestamp_ntz,region:string,power_consumption:double>" in plan


def test_monthly_reads_only_the_columns_it_needs(spark, sf001):
    plan = formatted(jobs.monthly_consumption(spark, sf001))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ["meter_id", "weather_condition", "population_density", "received_at", "economic_activity"]:
        assert unused not in schema


BATCH_JOBS = [
    "monthly_consumption", "regional_performance", "weather_impact", "peak_hours", "regions_by_consumption",
    "daily_peak_hour", "peak_demand_day", "rolling_daily_consumption", "monthly_growth", "load_balance",
    "outage_episodes", "reading_gaps", "latest_reading_per_meter_time", "duplicate_report",
    "consumption_anomalies", "meter_consumption_anomalies", "approx_heavy_meters", "top_meters_by_consumption",
    "region_spelling_audit", "consumption_rollup", "meter_summary",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cartesian_or_nested_loop_joins(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_series_windows_partition_by_meter_and_day(spark, sf001):
    plan = jobs.reading_gaps(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and "_bucket" in plan


def test_aggregates_combine_before_the_shuffle(spark, sf001):
    plan = plan_text(jobs.monthly_consumption(spark, sf001))
    assert plan.count("HashAggregate") >= 2


@pytest.mark.parametrize("name", ["outage_episodes", "reading_gaps"])
def test_series_jobs_scan_and_shuffle_the_points_once(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    df.collect()
    final = formatted(df).split("== Initial Plan ==")[0]
    assert final.count("Scan parquet") == 1
    assert "ReusedExchange" in final


def test_hourly_series_reads_and_shuffles_the_hours_once(spark, sf001):
    df = conformed.hourly_series(tables.read_readings(spark, sf001))
    df.collect()
    final = formatted(df).split("== Initial Plan ==")[0]
    assert final.count("Scan parquet") == 1
    assert "ReusedExchange" in final


def test_latest_reading_limits_each_key_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan_text(jobs.latest_reading_per_meter_time(spark, sf001))


@pytest.mark.parametrize("count", [meters.reading_dedup, meters.duplicate_report, conformed.judge_readings])
def test_copies_are_counted_after_the_shuffle(spark, sf001, count):
    # The plan lists later steps first: the scan and the first shuffle hold no rows for grouping.
    plan = plan_text(count(tables.read_readings(spark, sf001)))
    assert plan.rindex("Aggregate") < plan.rindex("Exchange")


def test_copies_are_counted_in_one_shuffle(spark, sf001):
    assert plan_text(jobs.reading_dedup(spark, sf001)).count("Exchange") == 1


def test_readings_are_judged_in_one_shuffle(spark, sf001):
    # The plan lists the steps above each scan before it.
    *branches, _ = plan_text(conformed.judge_readings(tables.read_readings(spark, sf001))).split("FileScan parquet")
    assert branches and all(b.count("Exchange") == 1 for b in branches)


def test_hot_meter_points_spread_over_many_partitions(spark, sf001):
    from pyspark.sql import functions as F

    from meterlake.operators import meters
    from meterlake.sources import tables

    readings = tables.read_readings(spark, sf001)
    hot = readings.groupBy("meter_id").count().orderBy(F.desc("count")).first()["meter_id"]
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pts = meters._meter_points(readings, with_flag=True)
        used = pts.where(F.col("meter_id") == hot).select(F.spark_partition_id()).distinct().count()
        total = pts.rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    assert total > 1 and used == total


def test_region_baselines_join_without_moving_readings(spark, sf001):
    plan = plan_text(jobs.consumption_anomalies(spark, sf001))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_hot_meter_is_split_in_the_baseline_join(spark, sf001):
    from meterlake.operators import meters

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # Spark splits a partition by the tasks that wrote it, so the readings come from several.
        df = meters.meter_consumption_anomalies(jobs.silver_analysis(spark, sf001).repartition(8))
        df.collect()
        plan = formatted(df)
    finally:
        for k, v in previous.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "skew=true" in plan


@pytest.mark.parametrize("name", ["consumption_anomalies", "meter_consumption_anomalies", "outage_episodes"])
def test_same_rows_without_broadcast_joins(spark, sf001, name):
    from tests.support import assert_same_rows

    with_broadcast = [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    previous = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        df = getattr(jobs, name)(spark, sf001)
        rows = [tuple(r) for r in df.collect()]
        plan = plan_text(df)
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "BroadcastHashJoin" not in plan
    assert_same_rows(rows, with_broadcast, rel=1e-12)


def test_gold_tables_read_the_readings_once(spark, sf0001, scratch):
    """The gold tables' own plans scan the small gold base, not the readings."""
    silver = cleaning.silver_clean(tables.read_readings(spark, sf0001))
    measures = medallion.publish_base(spark, silver, Lake(scratch, "one_scan_test"))
    for frame in medallion.gold_frames(measures).values():
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Scan parquet") == 1 and "power_consumption" not in plan


def test_inspection_periods_meet_readings_by_bucket(spark, sf0001):
    plan = jobs.inspection_impact(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
