"""Per-meter operators: daily load, summaries, top meters, series gaps and outage episodes,
re-read resolution, deduplication and anomaly baselines.

One feeder meter can hold a large share of all readings, so nothing here sorts
or buffers a whole meter in one task:

* aggregates are partial (map-side) first, so a hot meter collapses per task;
* series operators (gaps, outage episodes) work on (meter, day) buckets, so
  a hot meter's points are spread over as many tasks as it has days, and
  carry state across buckets through a per-(meter, day) summary that is one
  row per bucket;
* per-meter rankings use a window with a rank filter, which Spark runs as a
  per-task group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.calendar import reading_date, reading_month
from meterlake.functions.measures import agg_count, agg_mean, agg_stddev
from meterlake.functions.values import is_true
from meterlake.plans.lake import written_back
from meterlake.schema import DOUBLE_COLUMNS, LANDED_COLUMNS

KWH = "power_consumption"


def meter_daily_load(silver: DataFrame) -> DataFrame:
    """Daily total, count and largest reading per meter (region ignored)."""
    return (
        silver.where(F.col("meter_id").isNotNull())
        .withColumn("date", reading_date())
        .groupBy("meter_id", "date")
        .agg(F.sum(KWH).alias("total_kwh"), agg_count().alias("readings"), F.max(KWH).alias("peak_kwh"))
    )


def meter_summary(readings: DataFrame) -> DataFrame:
    """Per meter: reporting span, readings, distinct regions seen and positive consumption."""
    kwh = F.col(KWH)
    positive = F.when((kwh > 0) & ~F.isnan(kwh), kwh)
    return (
        readings.where(F.col("meter_id").isNotNull())
        .groupBy("meter_id")
        .agg(
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            agg_count().alias("readings"),
            F.count_distinct("region").alias("regions_seen"),
            F.sum(positive).alias("total_kwh"),
        )
    )


def top_meters_by_consumption(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest-consuming meters of each region, ties by meter id."""
    per_meter = (
        silver.where(F.col("meter_id").isNotNull())
        .groupBy("region", "meter_id")
        .agg(F.sum(KWH).alias("total_kwh"), agg_count().alias("readings"))
    )
    w = Window.partitionBy("region").orderBy(F.desc("total_kwh"), F.asc("meter_id"))
    return (
        per_meter.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("region", "rank", "meter_id", "total_kwh", "readings")
    )


def _meter_points(readings: DataFrame, with_flag: bool, bucket: str = "DAY") -> DataFrame:
    """Distinct (meter, timestamp) points, hash-partitioned by (meter, time bucket).

    Copies of a point collapse in a partial aggregate before any shuffle, so a
    hot group of re-sent rows costs one row per task.  The points are then
    partitioned by (meter, bucket): the in-bucket windows and the per-bucket
    summary share that partitioning.  A bucket is one ``bucket`` unit of time
    (its number since 1970, independent of any time zone), so a task holds at
    most one meter's readings of that span.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    # Never null, so both branches built on the points plan identically and share one shuffle.
    number = F.coalesce(F.timestamp_diff(bucket, epoch, F.col("timestamp")), F.lit(0))
    pts = readings.where(F.col("meter_id").isNotNull() & F.col("timestamp").isNotNull()).withColumn(
        "_bucket", number
    )
    keys = ["meter_id", "_bucket", "timestamp"]
    if with_flag:
        pts = pts.groupBy(*keys).agg(F.max(is_true("outage_flag")).alias("_flag"), F.min("region").alias("_region"))
    else:
        pts = pts.select(*keys).distinct()
    return pts.repartition("meter_id", "_bucket")


def _hours_between(start, end):
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3600.0 * 1_000_000)


def reading_gaps(readings: DataFrame, min_hours: float = 2.0) -> DataFrame:
    """Neighbouring distinct timestamps of a meter more than ``min_hours`` apart.

    Pairs inside a bucket come from a window over the bucket; the pair that
    spans two buckets links the previous non-empty bucket's last point to this
    bucket's first, from a window over the per-bucket summary (one row per
    meter and bucket, so bounded by the time span, not by the reading rate).
    """
    pts = _meter_points(readings, with_flag=False)
    in_bucket = Window.partitionBy("meter_id", "_bucket").orderBy("timestamp")
    inner = pts.select(
        "meter_id",
        F.lag("timestamp").over(in_bucket).alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
    ).where(F.col("gap_start").isNotNull())
    buckets = pts.groupBy("meter_id", "_bucket").agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")
    )
    by_bucket = Window.partitionBy("meter_id").orderBy("_bucket")
    across = buckets.select(
        "meter_id",
        F.lag("_last").over(by_bucket).alias("gap_start"),
        F.col("_first").alias("gap_end"),
    ).where(F.col("gap_start").isNotNull())
    pairs = inner.unionByName(across).withColumn("gap_hours", _hours_between(F.col("gap_start"), F.col("gap_end")))
    return pairs.where(F.col("gap_hours") > F.lit(float(min_hours)))


def _outage_runs(readings: DataFrame) -> DataFrame:
    """Maximal runs of outage-flagged points, consecutive in each meter's timestamp order.

    A point is a distinct timestamp of a meter, flagged when any of its rows is.
    All points of one run share the last unflagged timestamp before them (null
    for a run at the very start), which keys the run: inside a bucket it is a
    running maximum, and for a bucket's leading run it is the latest unflagged
    timestamp of the earlier buckets, a prefix maximum over the per-bucket
    summary joined back by (meter, bucket).
    """
    pts = _meter_points(readings, with_flag=True)
    off_ts = F.when(~F.col("_flag"), F.col("timestamp"))
    running = Window.partitionBy("meter_id", "_bucket").orderBy("timestamp").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged = pts.withColumn("_key", F.max(off_ts).over(running)).where(F.col("_flag"))
    summary = pts.groupBy("meter_id", "_bucket").agg(F.max(off_ts).alias("_off"))
    earlier = Window.partitionBy("meter_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select("meter_id", "_bucket", F.max("_off").over(earlier).alias("_prev_off"))
    keyed = flagged.join(summary, ["meter_id", "_bucket"]).select(
        "meter_id", "timestamp", "_region", F.coalesce(F.col("_key"), F.col("_prev_off")).alias("_key")
    )
    return (
        keyed.groupBy("meter_id", "_key")
        .agg(
            F.min("timestamp").alias("episode_start"),
            F.max("timestamp").alias("episode_end"),
            agg_count().alias("points"),
            F.min_by("_region", "timestamp").alias("region"),
        )
        .drop("_key")
    )


def outage_episodes(readings: DataFrame) -> DataFrame:
    """Runs of consecutive outage-flagged points of each meter: first and last timestamp, and points."""
    return _outage_runs(readings).drop("region")


def outage_duration_stats(readings: DataFrame) -> DataFrame:
    """Number and length of outage episodes per region and month of their start.

    An episode's region is the smallest one that the meter's rows give at its
    first timestamp; an episode of one point lasts 0 hours.
    """
    hours = _hours_between(F.col("episode_start"), F.col("episode_end"))
    return (
        _outage_runs(readings)
        .groupBy("region", reading_month("episode_start").alias("month"))
        .agg(
            agg_count().alias("episodes"),
            F.sum("points").alias("total_points"),
            F.sum(hours).alias("total_hours"),
            F.avg(hours).alias("avg_hours"),
            F.max(hours).alias("max_hours"),
        )
    )


def _row_struct(cols: list[str]):
    return F.struct(*[F.col(c) for c in cols])


def latest_reading_per_meter_time(readings: DataFrame) -> DataFrame:
    """For each meter and reading time, the most recently received row (re-reads resolved).

    Rows received at the same instant are told apart by their values (the
    largest row wins), so the choice is repeatable.  The first-row filter lets
    Spark keep only the best row per key within each task before the shuffle.
    """
    cols = [c for c in LANDED_COLUMNS if c in readings.columns]
    keyed = readings.where(F.col("meter_id").isNotNull() & F.col("timestamp").isNotNull())
    order = [F.col("received_at").desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in cols]
    w = Window.partitionBy("meter_id", "timestamp").orderBy(*order)
    return keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*cols)


def meter_last_state(readings: DataFrame) -> DataFrame:
    """Each meter's most recent reading: greatest timestamp, then latest arrival, then values."""
    cols = [c for c in LANDED_COLUMNS if c in readings.columns]
    keyed = readings.where(F.col("meter_id").isNotNull() & F.col("timestamp").isNotNull())
    row = _row_struct(cols)
    order = F.struct(F.col("timestamp"), F.col("received_at"), row)
    latest = keyed.groupBy("meter_id").agg(F.max_by(row, order).alias("_row"))
    return latest.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def reading_dedup(readings: DataFrame) -> DataFrame:
    """One row per distinct row (all columns; null equals null, NaN equals NaN) with its copies.

    Nearly all rows are distinct, so combining them before the shuffle would
    save little and hold every row of an input split in memory.  The rows are
    shuffled first instead: a task holds the distinct rows of one shuffle
    partition, however often they were sent.  Copies meet by the columns that
    are not floating point, as Spark normalises the others to group by them and
    would shuffle again.
    """
    cols = list(readings.columns)
    spread = readings.repartition(*[c for c in cols if c not in DOUBLE_COLUMNS])
    return spread.groupBy(*cols).agg(agg_count().alias("copies"))


def duplicate_report(readings: DataFrame) -> DataFrame:
    """Rows, distinct rows, repeated rows and (meter, time) keys with conflicting consumption.

    Two aggregation levels in one plan: exact copies collapse first, then each
    (meter, time) key compares its smallest and largest consumption; more than
    one distinct non-null value is exactly min <> max, with NaN counted as a value.
    """
    per_key = reading_dedup(readings).groupBy("meter_id", "timestamp").agg(
        F.sum("copies").alias("_rows"),
        agg_count().alias("_distinct"),
        F.min(KWH).alias("_lo"),
        F.max(KWH).alias("_hi"),
    )
    keyed = F.col("meter_id").isNotNull() & F.col("timestamp").isNotNull()
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.col("_rows") - F.col("_distinct")), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.count_if(keyed & (F.col("_lo") != F.col("_hi"))).alias("conflicting_keys"),
    )


def zscore_anomalies(silver: DataFrame, by: str, z: float = 3.0) -> DataFrame:
    """Readings more than ``z`` sample deviations from their group's mean consumption.

    The group baselines are written first and joined from the table: Spark
    knows its size, so it broadcasts small baselines without moving the readings
    and can split a hot key's partition otherwise, which it does not do for a
    join right above an aggregate.  Groups with a null or zero deviation give
    no rows.
    """
    base = silver.where(F.col(by).isNotNull())
    stats = base.groupBy(by).agg(agg_mean(KWH).alias("group_mean"), agg_stddev(KWH).alias("group_std"))
    stats = written_back(stats.where(F.col("group_std").isNotNull() & (F.col("group_std") > 0)), f"{by}-baselines")
    joined = base.select("timestamp", "meter_id", "region", KWH).join(stats, by)
    dev = F.col(KWH) - F.col("group_mean")
    return joined.where(F.abs(dev) > F.lit(float(z)) * F.col("group_std")).select(
        "timestamp",
        "meter_id",
        "region",
        KWH,
        "group_mean",
        "group_std",
        (dev / F.col("group_std")).alias("z_score"),
    )


def consumption_anomalies(silver: DataFrame, z: float = 3.0) -> DataFrame:
    return zscore_anomalies(silver, "region", z)


def meter_consumption_anomalies(silver: DataFrame, z: float = 3.0) -> DataFrame:
    return zscore_anomalies(silver, "meter_id", z)


def feeder_share_report(readings: DataFrame) -> DataFrame:
    """Per calendar day: readings, reporting meters and the busiest meter's share of readings.

    Shows how concentrated each day's load is on one meter, to plan for skew.
    The busiest meter has the most readings (ties: smallest id).  Both levels
    are aggregates combined per task before their shuffle, so no task holds
    all meters of a day.
    """
    keyed = readings.where(F.col("meter_id").isNotNull() & F.col("timestamp").isNotNull())
    per_meter = keyed.groupBy(reading_date().alias("date"), "meter_id").agg(agg_count().alias("_n"))
    busiest = F.min_by(F.struct("meter_id", "_n"), F.struct((-F.col("_n")).alias("k"), F.col("meter_id")))
    return per_meter.groupBy("date").agg(
        F.sum("_n").cast("bigint").alias("readings"),
        agg_count().alias("meters"),
        busiest.alias("_top"),
    ).select(
        "date",
        "readings",
        "meters",
        F.col("_top.meter_id").alias("top_meter"),
        F.col("_top._n").alias("top_meter_readings"),
        (F.col("_top._n") / F.col("readings")).alias("top_meter_share"),
    )
