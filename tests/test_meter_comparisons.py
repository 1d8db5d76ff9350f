"""Area outages, level shifts, peers and estimates on hand-built rows, and estimates against hidden readings."""

import math
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from meterlake.operators import comparisons, conformed, estimates, network
from meterlake.schema import LANDED_SCHEMA
from meterlake.sources import tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def at(hour, minute=0):
    return datetime(2025, 1, 1) + timedelta(hours=hour, minutes=minute)


def test_area_outages_last_as_long_as_hours_follow_each_other(spark):
    # Made-up outages: two meters at 23:00 and 0:00, one alone at 1:00, two again at 2:00.
    out = [("a", 23), ("b", 23), ("b", 24), ("c", 24), ("a", 25), ("a", 26), (" A", 26), ("c", 26)]
    data = [(m, at(h, 5), "North" if m == "a" else " north", True) for m, h in out]
    data += [(m, at(h), "North", None) for m in "abcd" for h in range(22, 27)]
    data += [(None, at(25), "North", True), ("d", None, "North", True), ("d", at(25), None, True)]
    frame = spark.createDataFrame(data, "meter_id string, timestamp timestamp_ntz, region string, outage_flag boolean")
    want = [("north", at(23), at(25), 3, 0.5), ("north", at(26), at(27), 2, 0.5)]
    assert rows(network.area_outages(frame)) == want
    assert rows(network.area_outages(frame.union(frame))) == want
    assert rows(network.area_outages(frame, min_share=0.6)) == []


def test_levels_shift_where_both_parts_are_most_even(spark):
    def days(meter, levels):
        return [(meter, date(2025, 1, 1) + timedelta(days=2 * i), 24 * kwh, 24) for i, kwh in enumerate(levels)]

    data = days("doubled", [1.0] * 9 + [2.0] * 7) + days("even", [0.3] * 20) + days("short", [1.0] * 6 + [9.0] * 7)
    # Both ends differ alike from the middle, so two splits are equally good.
    data += days("tie", [1.0] * 7 + [2.0] * 7 + [1.0] * 7) + days("infinite", [1.0] * 7 + [math.inf] + [3.0] * 7)
    frame = spark.createDataFrame(data, "meter_id string, date date, total_kwh double, readings long")
    found = {r[0]: r[1:] for r in rows(comparisons.meter_level_shifts(frame))}
    assert set(found) == {"doubled", "tie", "infinite"}
    assert found["doubled"][0] == date(2025, 1, 19) and found["tie"][0] == date(2025, 1, 15) and found["infinite"][0] == date(2025, 1, 17)
    for got, want in zip(found["doubled"][1:], (1.0, 2.0, 1.0), strict=True):
        assert math.isclose(got, want, rel_tol=1e-9)


def test_peers_agree_in_all_three_columns(spark):
    data = [("a", "N", "urban", None, 1.0), ("a", "N", "rural", None, 3.0), ("b", "N", "rural", None, 4.0), ("c", "N", "rural", None, 2.0)]
    data += [("d", "N", "rural", None, 8.0), ("e", "N", None, None, 5.0), ("f", None, "rural", None, 0.0)]
    frame = spark.createDataFrame(data, "meter_id string, region string, urbanization_level string, economic_activity string, power_consumption double")
    assert rows(comparisons.meter_peer_comparison(frame)) == [
        ("a", "N", "rural", None, 2.0, 4, 3.0, 2 / 3, 0.0),
        ("b", "N", "rural", None, 4.0, 4, 3.0, 4 / 3, 0.5),
        ("c", "N", "rural", None, 2.0, 4, 3.0, 2 / 3, 0.0),
        ("d", "N", "rural", None, 8.0, 4, 3.0, 8 / 3, 0.75),
        ("e", "N", None, None, 5.0, 1, 5.0, 1.0, 0.0),
    ]


def test_estimates_fall_back_from_power_to_means(spark):
    def reading(meter, hour, kwh, current=None):
        return {"meter_id": meter, "timestamp": at(hour), "power_consumption": kwh, "voltage": 200.0, "current": current, "power_factor": 1.0}

    data = [reading("a", 1, 2.0, 5.0), reading("a", 2, 6.0), reading("b", 3, 1.0), reading("b", 3, None)]
    data += [reading("a", 26, None), reading(" A", 4, math.nan, 10.0), reading("a", 5, None), reading("c", 6, None), reading("c", 6, math.nan)]
    frame = spark.createDataFrame([tuple(r.get(c) for c in LANDED_SCHEMA.names) for r in data], LANDED_SCHEMA)
    want = [("A", at(26), 6.0), ("A", at(4), 4.0), ("A", at(5), 4.0), ("C", at(6), 3.0)]
    assert rows(estimates.missing_reading_estimates(frame)) == sorted(want, key=str)
    nothing = frame.where("meter_id = 'c'")
    assert rows(estimates.missing_reading_estimates(nothing)) == [("C", at(6), None)]


def test_estimates_of_hidden_readings_beat_the_mean_of_region_and_hour(spark, sf001):
    readings = tables.read_readings(spark, sf001)
    hide = F.pmod(F.xxhash64(conformed.uniform_meter(), "timestamp"), F.lit(50)) == 0
    left = readings.withColumn("power_consumption", F.when(~F.coalesce(hide, F.lit(False)), F.col("power_consumption")))
    true = conformed.conform_readings(readings).where("outcome = 'kept'").withColumn("hour", F.hour("timestamp"))
    means = true.where(~hide).groupBy("region", "hour").agg(F.avg("power_consumption").alias("mean"))
    found = true.where(hide).join(estimates.missing_reading_estimates(left), ["meter_id", "timestamp"]).join(means, ["region", "hour"])
    off = lambda guess: F.median(F.abs(F.col("power_consumption") - F.col(guess)))
    n, ours, plain = found.agg(F.count("estimated_kwh"), off("estimated_kwh"), off("mean")).first()
    assert n >= 200 and ours <= plain / 10
