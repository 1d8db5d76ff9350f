"""Streaming jobs on small landings: restarts add nothing twice, late rows revise results."""

import datetime as dt
import os

from pyspark.sql import functions as F

from meterlake.operators import cleaning, gold, meters
from meterlake.schema import LANDED_SCHEMA
from meterlake.streaming import readings as rstream
from meterlake.streaming import uploads as ustream
from meterlake.streaming.upsert import upsert_partitions
from meterlake.sources import csv_uploads
from tests.fixtures import edge_readings
from tests.support import assert_same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def reading(ts, meter, region, kwh, received):
    """A made-up landed reading for the tests."""
    return (ts, meter, region, 220.0, 1.0, kwh, 0.9, False, 30.0, 80.0, 0.0, "clear", 3.0, 1.0, "urban", 1.0, "services", 3.0, received)


def land(spark, landing, name, data):
    spark.createDataFrame(data, LANDED_SCHEMA).write.parquet(os.path.join(landing, name))


def run(query):
    query.awaitTermination()
    query.stop()


def test_silver_stream_restarts_without_duplicates(spark, scratch):
    landing, silver, ckpt = (os.path.join(scratch, x) for x in ("landing", "silver", "ckpt"))
    edge = edge_readings(spark)
    edge.where(F.col("meter_id") <= "MTR0006").write.parquet(os.path.join(landing, "w1"))
    run(rstream.start_silver_stream(rstream.landed_readings_stream(spark, landing), silver, ckpt))
    run(rstream.start_silver_stream(rstream.landed_readings_stream(spark, landing), silver, ckpt))
    assert rstream.read_silver(spark, silver).count() == 6
    edge.where(F.col("meter_id") > "MTR0006").write.parquet(os.path.join(landing, "w2"))
    run(rstream.start_silver_stream(rstream.landed_readings_stream(spark, landing), silver, ckpt))
    got = rstream.read_silver(spark, silver)
    assert_same_rows(rows(got), rows(cleaning.silver_clean(edge)))


def test_daily_stream_revises_days_with_late_readings(spark, scratch):
    landing, daily, ckpt = (os.path.join(scratch, x) for x in ("landing", "daily", "ckpt"))
    day = dt.datetime(2025, 3, 1, 10)
    first = [reading(day, "M1", "Aceh", 1.0, day), reading(day + dt.timedelta(days=1), "M1", "Aceh", 2.0, day)]
    late = [reading(day + dt.timedelta(hours=3), "M2", "Aceh", 4.0, day + dt.timedelta(days=20))]
    land(spark, landing, "w1", first)
    run(rstream.start_daily_stream(rstream.landed_readings_stream(spark, landing), daily, ckpt))
    before = {r.date: r.daily_total_kwh for r in rstream.read_daily_table(spark, daily).collect()}
    assert before == {dt.date(2025, 3, 1): 1.0, dt.date(2025, 3, 2): 2.0}
    land(spark, landing, "w2", late)
    run(rstream.start_daily_stream(rstream.landed_readings_stream(spark, landing), daily, ckpt))
    got = rstream.read_daily_table(spark, daily)
    want = gold.daily_consumption(cleaning.silver_clean(spark.createDataFrame(first + late, LANDED_SCHEMA)))
    assert_same_rows(rows(got.select(*want.columns)), rows(want))


def test_meter_state_keeps_the_newest_reading(spark, scratch):
    landing, state, ckpt = (os.path.join(scratch, x) for x in ("landing", "state", "ckpt"))
    t = dt.datetime(2025, 5, 1, 8)
    land(spark, landing, "w1", [reading(t, "M1", "Aceh", 1.0, t), reading(t, "M2", "Aceh", 2.0, t)])
    run(rstream.start_meter_state_stream(rstream.landed_readings_stream(spark, landing), state, ckpt))
    # A late row with an older reading time must not replace M1's newer one.
    land(spark, landing, "w2", [reading(t - dt.timedelta(days=3), "M1", "Aceh", 9.0, t + dt.timedelta(days=5)),
                                reading(t + dt.timedelta(hours=1), "M2", "Aceh", 3.0, t + dt.timedelta(hours=1))])
    run(rstream.start_meter_state_stream(rstream.landed_readings_stream(spark, landing), state, ckpt))
    got = {r.meter_id: r.power_consumption for r in rstream.read_meter_state(spark, state).collect()}
    assert got == {"M1": 1.0, "M2": 3.0}
    both = spark.read.parquet(os.path.join(landing, "*"))
    assert_same_rows(rows(rstream.read_meter_state(spark, state)), rows(meters.meter_last_state(both)))


def test_replaying_an_upsert_leaves_the_table_unchanged(spark, scratch):
    path = os.path.join(scratch, "table")
    batch = spark.createDataFrame([("a", 1, "p1"), ("b", 2, "p1"), ("c", 3, "p2")], "k string, v int, part string")
    upsert_partitions(batch, path, ["k"], "part")
    change = spark.createDataFrame([("b", 20, "p1")], "k string, v int, part string")
    upsert_partitions(change, path, ["k"], "part")
    once = sorted(rows(spark.read.parquet(path)))
    upsert_partitions(change, path, ["k"], "part")
    assert sorted(rows(spark.read.parquet(path))) == once == [("a", 1, "p1"), ("b", 20, "p1"), ("c", 3, "p2")]


def test_an_upsert_writes_one_file_for_each_partition(spark, scratch):
    path = os.path.join(scratch, "table")
    rows_of = lambda n: spark.range(0, n, 1, 8).select("id", (F.col("id") % 3).alias("part"))
    for n in (300, 600):
        upsert_partitions(rows_of(n), path, ["id"], "part")
        files = [f for _, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
        assert len(files) == 3
    assert spark.read.parquet(path).count() == 600


def test_upload_stream_ingests_each_file_once(spark, scratch):
    root, bronze, ckpt = (os.path.join(scratch, x) for x in ("uploads", "bronze", "ckpt"))
    os.makedirs(os.path.join(root, "landing"))
    header = "timestamp,meter_id,region,voltage,current,power_consumption,power_factor,outage_flag,temperature,humidity,rainfall,weather_condition,wind_speed,population_density,urbanization_level,average_income,economic_activity,household_size"
    # Made-up upload files for the test.
    files = {
        "landing/one.csv": [header, "2025-01-01 00:00:00,M1,Aceh,220,1,1,1,True,1,1,1,c,1,1,u,1,e,1", ""],
        "landing/two.csv": ["2025-01-01 01:00:00,M2,Aceh,220,1,2,1,False,1,1,1,c,1,1,u,1,e,1",
                            "2025-01-01 02:00:00,M3,Aceh,220,1,3,1,0,1,1,1,c,1,1,u,1,e,1"],
    }

    def write(name):
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(files[name]) + "\n")

    write("landing/one.csv")
    run(ustream.start_bronze_stream(ustream.upload_files_stream(spark, root), bronze, ckpt))
    write("landing/two.csv")
    run(ustream.start_bronze_stream(ustream.upload_files_stream(spark, root), bronze, ckpt))
    run(ustream.start_bronze_stream(ustream.upload_files_stream(spark, root), bronze, ckpt))
    got = ustream.read_bronze(spark, bronze)
    lines = spark.createDataFrame(
        [(n, i + 1, l) for n, ls in files.items() for i, l in enumerate(ls)], "file_name string, line_no bigint, line string"
    )
    assert_same_rows(rows(got), rows(csv_uploads.csv_scan_typed(lines, with_file_name=True)))
    assert {r.meter_id: r.outage_flag for r in got.collect()} == {"M1": True, "M3": None}
