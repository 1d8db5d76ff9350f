"""Small hand-built inputs with known answers."""

from __future__ import annotations

import datetime as dt

from meterlake.schema import LANDED_SCHEMA

NAN = float("nan")

# Made-up readings for the tests, one per cleaning edge case:
# (id, timestamp, region, voltage, power_consumption, power_factor, outage_flag, temperature, rainfall)
EDGE_ROWS = [
    (1, "2025-01-05 00:00:00", "Aceh", 170.0, 1.0, -0.5, True, 24.0, 1.0),
    (2, "2025-01-05 00:30:00", "Aceh", 250.0, 3.0, 1.5, False, 28.0, None),
    (3, "2025-02-01 23:00:00", "Aceh", None, 8.0, None, None, 38.0, 2.0),
    (4, "2024-12-31 23:59:59", "Medan", 180.0, 2.0, 0.0, True, 30.0, None),
    (5, "2025-01-01 00:00:00", "Medan", 240.0, 10.0, 1.0, True, 30.0, 0.5),
    (6, "2025-01-03 12:00:00", "Jambi", NAN, 4.0, 0.9, False, 26.0, 0.0),
    (7, "2025-01-02 01:00:00", "Medan", 220.0, 0.0, 0.9, False, 30.0, 0.0),
    (8, "2025-01-02 02:00:00", "Medan", 220.0, -1.0, 0.9, False, 30.0, 0.0),
    (9, "2025-01-02 03:00:00", "Medan", 220.0, None, 0.9, False, 30.0, 0.0),
    (10, "2025-01-02 04:00:00", None, 220.0, 1.0, 0.9, False, 30.0, 0.0),
    (11, None, "Medan", 220.0, 1.0, 0.9, False, 30.0, 0.0),
    (12, None, "Medan", 220.0, 1.0, 0.9, False, 30.0, 0.0),
    (13, "2025-01-02 05:00:00", "Medan", 220.0, NAN, 0.9, False, 30.0, 0.0),
]


def _ts(text):
    return None if text is None else dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def edge_readings(spark):
    """The edge rows as landed readings; the meter id carries the row id."""
    rows = []
    for rid, ts, region, volt, kwh, pf, flag, temp, rain in EDGE_ROWS:
        rows.append(
            (
                _ts(ts), f"MTR{rid:04d}", region, volt, 1.0, kwh, pf, flag, temp, 80.0, rain,
                "clear", 5.0, 1000.0, "urban", 3_000_000.0, "services", 3.0,
                dt.datetime(2025, 3, 1),
            )
        )
    return spark.createDataFrame(rows, LANDED_SCHEMA)
