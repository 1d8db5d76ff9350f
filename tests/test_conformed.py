"""Conformed readings, their quarantine and the hourly series on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from meterlake.operators import conformed
from meterlake.plans import medallion
from meterlake.plans.lake import Lake
from meterlake.schema import LANDED_COLUMNS, LANDED_SCHEMA

NAN = float("nan")


def readings(spark, rows):
    """Rows of (meter, time, kwh, region, received day)."""
    made = []
    for meter, time, kwh, region, day in rows:
        row = dict.fromkeys(LANDED_COLUMNS) | {
            "meter_id": meter,
            "timestamp": time and dt.datetime.fromisoformat(time),
            "power_consumption": kwh,
            "region": region,
            "voltage": 300.0,
            "received_at": dt.datetime(2025, 3, day),
        }
        made.append(tuple(row[c] for c in LANDED_COLUMNS))
    return spark.createDataFrame(made, LANDED_SCHEMA)


def test_every_removed_row_is_in_the_quarantine_with_its_reason(spark, scratch):
    rows = [
        ("M1", "2025-01-01T00:00", 1.0, "Aceh", 1),
        (" m1 ", "2025-01-01T00:00", 2.0, "ACEH ", 2),
        ("M1", "2025-01-01T00:00", 3.0, "Aceh", 2),
        *[("M2", "2025-01-01T00:00", 4.0, "Medan", 1)] * 5,
        ("M2", "2025-01-01T01:00", -1.0, None, 1),
        ("M2", "2025-01-01T02:00", NAN, "Aceh", 1),
        (None, "2025-01-01T00:00", 1.0, "Aceh", 1),
        (None, "2025-01-01T00:00", 1.0, "Aceh", 1),
        ("M3", None, 1.0, "Aceh", 1),
    ]
    repaired, removed = medallion.publish_conformed(spark, readings(spark, rows), Lake(scratch, "conformed_test"))
    kept = {(r.meter_id, r.timestamp.hour): (r.power_consumption, r.region, r.voltage) for r in repaired.collect()}
    assert kept == {("M1", 0): (3.0, "Aceh", 240.0), ("M2", 0): (4.0, "Medan", 240.0), ("M2", 1): (-1.0, "Medan", 240.0)}
    reasons = {r.reason: r.n for r in removed.groupBy("reason").agg(F.sum("copies").alias("n")).collect()}
    assert reasons == {"superseded": 2, "copy": 4, "no consumption": 1, "no meter": 2, "no time": 1}
    assert len(kept) + sum(reasons.values()) == len(rows)


def test_copies_agree_in_nulls_nan_and_zeros_of_either_sign(spark):
    # Made-up rows: an early reading sent three times, a later one sent twice, one without consumption sent twice.
    rows = readings(spark, [("M1", "2025-01-01T00:00", k, "Aceh", d) for k, d in [(0.0, 1), (-0.0, 1), (0.0, 1), (2.0, 2), (2.0, 2), (NAN, 1), (NAN, 1)]])
    rows = rows.withColumns({"current": F.lit(NAN), "rainfall": -F.abs("power_consumption") * 0})
    judged = conformed.judge_readings(rows).select("outcome", "reason", "power_consumption", "copies").collect()
    assert sorted(map(str, map(tuple, judged))) == [
        "('kept', None, 2.0, 1)",
        "('removed', 'copy', 2.0, 1)",
        "('removed', 'no consumption', nan, 2)",
        "('removed', 'superseded', 0.0, 3)",
    ]


def test_a_reading_sent_again_and_again_is_compared_as_one_row(spark):
    rows = readings(spark, [("M1", "2025-01-01T00:00", 1.0, "Aceh", 1)] * 300 + [("M1", "2025-01-01T00:00", 2.0, "Aceh", 2)])
    assert conformed._copies_counted(rows).count() == 2
    judged = conformed.judge_readings(rows).select("reason", "power_consumption", "copies").collect()
    assert {tuple(r) for r in judged} == {(None, 2.0, 1), ("superseded", 1.0, 300)}
    assert conformed.judge_readings(rows.limit(0)).collect() == []


def test_all_rows_decide_how_a_home_region_is_written(spark):
    rows = [("M1", "2025-01-01T00:00", 1.0, "ACEH", 1), ("M2", None, 1.0, "Aceh", 1), (None, "2025-01-01T00:00", 1.0, "Aceh", 1)]
    rows += [("M3", "2025-01-01T00:00", 1.0, None, 1), ("M1", "2025-01-01T01:00", NAN, "Medan", 1), ("M1", "2025-01-01T02:00", NAN, "Medan", 1)]
    assert [tuple(r) for r in conformed.home_regions(readings(spark, rows)).collect()] == [("M1", "Aceh")]


def test_gaps_are_filled_across_months(spark):
    hours = ["2025-01-31T22:10", "2025-01-31T22:50", "2025-02-01T02:00", "2025-02-01T04:00", "2025-04-01T00:00"]
    rows = readings(spark, [("M1", h, k, "Aceh", 1) for h, k in zip(hours, (1.0, 1.0, 6.0, 0.0, 5.0))])
    series = {r.hour_start.isoformat(): (r.kwh, r.readings) for r in conformed.hourly_series(rows).collect()}
    assert series == {
        "2025-01-31T22:00:00": (2.0, 2),
        "2025-01-31T23:00:00": (3.0, 0),
        "2025-02-01T00:00:00": (4.0, 0),
        "2025-02-01T01:00:00": (5.0, 0),
        "2025-02-01T02:00:00": (6.0, 1),
        "2025-02-01T03:00:00": (3.0, 0),
        "2025-02-01T04:00:00": (0.0, 1),
        "2025-04-01T00:00:00": (5.0, 1),
    }


def test_hours_without_meter_or_time_are_left_out(spark):
    rows = [(None, "2025-01-01T00:00", 1.0, "Aceh", 1), ("M1", None, 1.0, "Aceh", 1), ("M1", "2025-01-01T00:00", 2.0, "Aceh", 1)]
    assert [(r.meter_id, r.kwh) for r in conformed.hourly_series(readings(spark, rows)).collect()] == [("M1", 2.0)]
