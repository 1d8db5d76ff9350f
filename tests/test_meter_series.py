"""Outages, gaps and regions of meters on hand-built rows with hand-computed answers."""

from datetime import datetime

from meterlake.operators import meters, quality

SCHEMA = "meter_id string, timestamp timestamp_ntz, outage_flag boolean, region string"


def at(day, hour=0):
    return datetime(2025, 1, day, hour)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def readings(spark):
    """Made-up readings: an outage over midnight, one from the first point on, a repeated row and null keys."""
    return spark.createDataFrame(
        [
            ("a", at(1, 22), False, "North"),
            ("a", at(1, 23), True, "North"),
            ("a", at(1, 23), True, "North"),
            ("a", at(2, 1), True, "South"),
            ("a", at(4, 1), True, None),
            ("a", at(4, 2), None, "North"),
            ("a", at(4, 3), True, None),
            ("b", at(1, 5), True, "north "),
            ("b", at(1, 5), False, "East"),
            ("b", at(1, 6), False, " NORTH"),
            ("c", at(1, 5), False, "East"),
            (None, at(1, 5), True, "East"),
            ("c", None, True, "east"),
        ],
        SCHEMA,
    )


def test_outages_run_across_days(spark):
    assert rows(meters.outage_episodes(readings(spark))) == [
        ("a", at(1, 23), at(4, 1), 3),
        ("a", at(4, 3), at(4, 3), 1),
        ("b", at(1, 5), at(1, 5), 1),
    ]


def test_outage_lengths_count_for_the_region_and_month_of_the_start(spark):
    assert rows(meters.outage_duration_stats(readings(spark))) == [
        ("East", "2025-01", 1, 1, 0.0, 0.0, 0.0),
        ("North", "2025-01", 1, 3, 50.0, 50.0, 50.0),
        (None, "2025-01", 1, 1, 0.0, 0.0, 0.0),
    ]


def test_gaps_are_longer_than_two_hours(spark):
    assert rows(meters.reading_gaps(readings(spark))) == [("a", at(2, 1), at(4, 1), 48.0)]


def test_meters_with_several_regions(spark):
    assert rows(quality.meter_region_mismatch(readings(spark))) == [
        ("a", "north", 4),
        ("a", "south", 1),
        ("b", "east", 1),
        ("b", "north", 2),
    ]
