"""Approximate measures stay within their stated error against exact counts."""

import collections

import pytest

from meterlake import jobs
from tests.support import run_sql

CLEAN = """
SELECT region, strftime(timestamp, '%Y-%m') AS month, meter_id, power_consumption AS kwh
FROM meter_readings
WHERE timestamp IS NOT NULL AND region IS NOT NULL AND power_consumption > 0 AND NOT isnan(power_consumption)
"""


@pytest.mark.parametrize("data", ["sf0001", "sf001", "odd"])
def test_distinct_meters_within_ten_percent(spark, request, data):
    d = request.getfixturevalue(data)
    _, _, exact = run_sql(d, f"SELECT region, month, count(*), count(DISTINCT meter_id) FROM ({CLEAN}) GROUP BY ALL")
    want = {(r, m): (n, k) for r, m, n, k in exact}
    got = {(r.region, r.month): (r.readings, r.approx_meters) for r in jobs.approx_distinct_meters(spark, d).collect()}
    assert set(got) == set(want)
    for key, (n, k) in want.items():
        assert got[key][0] == n
        assert abs(got[key][1] - k) <= max(0.1 * k, 0), (key, got[key], k)


@pytest.mark.parametrize("data", ["sf0001", "sf001", "odd"])
def test_quantiles_are_readings_within_rank_error(spark, request, data):
    d = request.getfixturevalue(data)
    _, _, rows = run_sql(d, f"SELECT region, kwh FROM ({CLEAN})")
    per_region = collections.defaultdict(list)
    for region, kwh in rows:
        per_region[region].append(kwh)
    for r in jobs.consumption_quantiles(spark, d).collect():
        values = sorted(per_region[r.region])
        n = len(values)
        assert r.readings == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in set(values)
            at_most = sum(1 for x in values if x <= v)
            assert (q - 0.01) * n <= at_most <= (q + 0.01) * n + 1, (r.region, q, v, at_most, n)


@pytest.mark.parametrize("data", ["sf0001", "sf001", "odd"])
def test_heavy_meters_bounds(spark, request, data):
    d = request.getfixturevalue(data)
    _, _, rows = run_sql(d, "SELECT meter_id, count(*) FROM meter_readings WHERE meter_id IS NOT NULL GROUP BY 1")
    total = sum(c for _, c in rows)
    exact = dict(rows)
    got = {r.meter_id: r.approx_readings for r in jobs.approx_heavy_meters(spark, d).collect()}
    for meter, c in exact.items():
        if c >= 0.01 * total:
            assert meter in got
        if c < 0.009 * total:
            assert meter not in got
    for meter, c in got.items():
        assert abs(c - exact[meter]) <= 0.001 * total


def test_top_meters_plan_limits_groups_before_the_shuffle(spark, sf001):
    plan = jobs.top_meters_by_consumption(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
