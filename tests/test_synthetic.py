"""The synthetic generator: repeatable at any partitioning, values in their ranges."""

import statistics

from meterlake.sources import synthetic

SETS = {
    "region": ["Aceh", "Jambi", "Medan"],
    "weather_condition": ["clear", "cloudy"],
    "urbanization_level": ["rural", "urban"],
    "economic_activity": [],
}


def test_same_rows_at_any_partitioning(spark):
    a = synthetic.generate_readings(spark, SETS, n=2000, seed=5, num_partitions=1).collect()
    b = synthetic.generate_readings(spark, SETS, n=2000, seed=5, num_partitions=7).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in sorted(b, key=lambda r: r.timestamp)]
    c = synthetic.generate_readings(spark, SETS, n=2000, seed=6).collect()
    assert [tuple(r) for r in a] != [tuple(r) for r in c]


def test_ranges_and_moments(spark):
    rows = synthetic.generate_readings(spark, SETS, n=20000, seed=1).collect()
    assert rows[1].timestamp.hour == 1 and rows[0].timestamp.year == 2025
    assert {r.region for r in rows} == set(SETS["region"])
    assert all(r.economic_activity is None for r in rows)
    assert all(r.meter_id.startswith("MTR") and 1000 <= int(r.meter_id[3:]) <= 9999 for r in rows)
    assert all(0.1 <= r.power_consumption <= 5 and 0.7 <= r.power_factor <= 1 for r in rows)
    assert all(24 <= r.temperature <= 35 and r.rainfall >= 0 for r in rows)
    volts = [r.voltage for r in rows]
    assert abs(statistics.mean(volts) - 220) < 0.2 and abs(statistics.stdev(volts) - 5) < 0.2
    rain = [r.rainfall for r in rows]
    assert abs(statistics.mean(rain) - 1.5) < 0.05
    flags = sum(r.outage_flag for r in rows) / len(rows)
    assert 0.48 < flags < 0.52
    assert all(r.voltage == round(r.voltage, 2) and r.average_income == round(r.average_income) for r in rows)
