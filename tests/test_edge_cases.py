"""Cleaning and aggregation rules on hand-built rows with hand-computed answers."""

import math

import pytest

from meterlake.operators import cleaning, gold, reports
from tests.fixtures import edge_readings


def ids(df):
    return sorted(int(r["meter_id"][3:]) for r in df.select("meter_id").collect())


def by_id(df, col):
    return [r[col] for r in df.orderBy("meter_id").select(col).collect()]


def test_variants_keep_the_documented_rows(spark):
    r = edge_readings(spark)
    assert ids(cleaning.silver_clean(r)) == [1, 2, 3, 4, 5, 6]
    assert ids(cleaning.silver_analysis(r)) == [1, 2, 3, 4, 5, 6]
    assert ids(cleaning.silver_basic(r)) == [1, 2, 3, 4, 5, 6, 7, 8]


def test_clamps_keep_null_and_turn_nan_to_null(spark):
    s = cleaning.silver_analysis(edge_readings(spark))
    assert by_id(s, "voltage") == [180.0, 240.0, None, 180.0, 240.0, None]
    assert by_id(s, "power_factor") == [0.0, 1.0, None, 0.0, 1.0, 0.9]
    assert by_id(s, "day_of_week") == [1, 1, 7, 3, 4, 6]


def test_rejects_name_the_first_failed_rule(spark):
    rej = cleaning.silver_rejects(edge_readings(spark))
    got = {int(r["meter_id"][3:]): r["reject_reason"] for r in rej.collect()}
    assert got == {
        7: "nonpositive_consumption",
        8: "nonpositive_consumption",
        9: "null_consumption",
        10: "null_region",
        11: "null_timestamp",
        12: "null_timestamp",
        13: "null_consumption",
    }


def test_monthly_variability(spark):
    g = gold.monthly_variability(cleaning.silver_analysis(edge_readings(spark)))
    rows = {(r["region"], r["month"]): r for r in g.collect()}
    aceh = rows[("Aceh", "2025-01")]
    assert (aceh.total_kwh, aceh.avg_kwh, aceh.avg_temp, aceh.total_rain) == (4.0, 2.0, 26.0, 1.0)
    assert (aceh.total_outages, aceh.total_readings, aceh.avg_voltage) == (1, 2, 210.0)
    assert aceh.std_consumption == pytest.approx(math.sqrt(2))
    feb = rows[("Aceh", "2025-02")]
    assert feb.avg_voltage is None and feb.std_consumption is None and feb.total_outages == 0
    assert rows[("Medan", "2024-12")].total_rain is None
    assert rows[("Medan", "2025-01")].total_kwh == 10.0
    assert len(rows) == 5


def test_basic_summary_keeps_nonpositive_and_zero_rain(spark):
    g = gold.monthly_summary(cleaning.silver_basic(edge_readings(spark)))
    rows = {(r["region"], r["month"]): r for r in g.collect()}
    assert rows[("Medan", "2024-12")].total_rain == 0.0
    assert rows[("Medan", "2025-01")].total_kwh == 9.0
    assert rows[("Medan", "2025-01")].avg_kwh == 3.0


def test_correlation_is_null_for_one_row_or_constant(spark):
    g = gold.weather_correlation(cleaning.silver_analysis(edge_readings(spark)))
    got = {r["region"]: r["temp_correlation"] for r in g.collect()}
    assert got["Aceh"] == pytest.approx(1.0)
    assert got["Jambi"] is None
    assert got["Medan"] is None


def test_second_level_means_are_unweighted_and_ties_break_by_region(spark):
    monthly = gold.monthly_consumption(cleaning.silver_clean(edge_readings(spark)))
    v1 = [(r.region, r.total_annual_kwh, r.avg_monthly_kwh) for r in reports.regional_performance(monthly).collect()]
    assert v1 == [("Aceh", 12.0, 5.0), ("Medan", 12.0, 6.0), ("Jambi", 4.0, 4.0)]
    stats = reports.overall_stats(monthly).first()
    assert (stats.total_consumption, stats.avg_consumption) == (28.0, pytest.approx(5.2))


def test_peak_hours_in_clock_order_and_top_hours(spark):
    silver = cleaning.silver_clean(edge_readings(spark))
    hourly = gold.hourly_patterns(silver)
    v3 = [(r.hour, r.avg_consumption, r.total_readings) for r in reports.peak_hours(hourly).collect()]
    assert v3 == [(0, 6.0, 3), (12, 4.0, 1), (23, 5.0, 2)]
    top = [r.hour for r in reports.top_peak_hours(hourly, 3).orderBy("rank").collect()]
    assert top == [0, 23, 12]


def test_pivot_has_all_hours(spark):
    hourly = gold.hourly_patterns(cleaning.silver_clean(edge_readings(spark)))
    wide = reports.region_hour_pivot(hourly)
    assert wide.columns == ["region"] + [f"h{h:02d}" for h in range(24)]
    medan = wide.where("region = 'Medan'").first()
    assert medan.h00 == 10.0 and medan.h23 == 2.0 and medan.h12 is None


def test_empty_input_keeps_schemas(spark):
    empty = edge_readings(spark).limit(0)
    silver = cleaning.silver_analysis(empty)
    for df in [
        gold.monthly_variability(silver),
        gold.daily_extremes(silver),
        gold.hourly_load_profile(silver),
        gold.weather_correlation(silver),
    ]:
        assert df.count() == 0
        assert len(df.columns) >= 3


def test_labels_round_half_to_even_and_group_digits(spark):
    from meterlake.functions.formatting import mean_label, total_label

    df = spark.createDataFrame([(12345.5, 1234.505), (2.5, 0.125), (1234567.0, 1.0)], "t double, m double")
    got = [(r[0], r[1]) for r in df.select(total_label("t"), mean_label("m")).collect()]
    assert got[0][0] == "12,346" and got[1][0] == "2" and got[2][0] == "1,234,567"
    assert got[1][1] == "0.12" and got[2][1] == "1.00"
