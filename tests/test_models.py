"""Models: least squares against numpy, clusters on planted bands, forecasts, tamper score."""

import datetime as dt
import math

import numpy as np
import pytest

from meterlake import jobs
from tests.support import run_sql


def test_regression_matches_numpy_lstsq(spark, sf001):
    got = {r.region: r for r in jobs.consumption_regression(spark, sf001).collect()}
    _, _, rows = run_sql(
        sf001,
        """SELECT region, power_consumption, temperature, humidity, rainfall, wind_speed FROM meter_readings
           WHERE timestamp IS NOT NULL AND region IS NOT NULL AND power_consumption > 0 AND NOT isnan(power_consumption)
             AND temperature IS NOT NULL AND NOT isnan(temperature) AND humidity IS NOT NULL AND NOT isnan(humidity)
             AND rainfall IS NOT NULL AND NOT isnan(rainfall) AND wind_speed IS NOT NULL AND NOT isnan(wind_speed)""",
    )
    by_region = {}
    for region, *vals in rows:
        by_region.setdefault(region, []).append(vals)
    checked = 0
    for region, vals in by_region.items():
        a = np.array(vals, dtype=float)
        y, x = a[:, 0], np.column_stack([np.ones(len(a)), a[:, 1:]])
        r = got[region]
        assert r.rows == len(a)
        if len(a) < 6 or np.linalg.matrix_rank(x) < 5:
            continue
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        fitted = x @ beta
        r2 = 1 - ((y - fitted) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        if np.linalg.cond(x[:, 1:] - x[:, 1:].mean(axis=0)) > 1e6:
            continue
        assert r.intercept == pytest.approx(beta[0], rel=1e-5, abs=1e-6)
        assert [r.coef_temperature, r.coef_humidity, r.coef_rainfall, r.coef_wind_speed] == pytest.approx(list(beta[1:]), rel=1e-5, abs=1e-7)
        assert r.r2 == pytest.approx(r2, rel=1e-5, abs=1e-8)
        checked += 1
    assert checked >= 5
    small = [r for r in got.values() if r.rows < 6]
    assert all(r.intercept is None and r.r2 is None for r in small)


def _planted_profile(spark):
    # Nine made-up regions in three well separated bands of consumption and density.
    rows = []
    for band, (kwh, density) in enumerate([(1.0, 500.0), (5.0, 2500.0), (9.0, 4500.0)]):
        for i in range(3):
            rows.append((f"R{band}{i}", kwh + 0.1 * i, 0.1, kwh + 1, 0.01, density + 10 * i, 4e6, 3.0, 0.5, 100))
    return spark.createDataFrame(
        rows,
        "region string, mean_kwh double, std_kwh double, peak_kwh double, outage_rate double, "
        "mean_population_density double, mean_average_income double, mean_household_size double, "
        "urban_share double, readings bigint",
    )


def test_tamper_scores_rank_later_inspections(spark, request):
    import os

    from tests.conftest import data_root

    d = os.path.join(data_root(), "sf0.1")
    scores = {r.meter_id: r.score for r in jobs.tamper_classifier(spark, d).collect()}
    assert all(0.0 <= s <= 1.0 for s in scores.values())
    _, _, rows = run_sql(
        d,
        """SELECT meter_id, y, first_at FROM (
             SELECT meter_id, CASE WHEN replace(lower(trim(verdict)), ' ', '_') = 'no_issue' THEN 0 ELSE 1 END AS y,
                    row_number() OVER (PARTITION BY meter_id ORDER BY inspected_at DESC, inspection_id DESC) AS rn,
                    min(inspected_at) OVER (PARTITION BY meter_id) AS first_at
             FROM meter_inspections WHERE verdict IS NOT NULL) WHERE rn = 1""",
    )
    held = [(scores[m], y) for m, y, first in rows if first >= dt.datetime(2026, 7, 1) and m in scores]
    pos = [s for s, y in held if y == 1]
    neg = [s for s, y in held if y == 0]
    pairs = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert pairs / (len(pos) * len(neg)) >= 0.7
    again = {r.meter_id: r.score for r in jobs.tamper_classifier(spark, d).collect()}
    assert all(math.isclose(scores[m], again[m], rel_tol=1e-9, abs_tol=1e-12) for m in scores)
