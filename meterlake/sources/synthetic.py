"""Repeatable synthetic readings for load tests.

Every value is a function of the row number and the seed only: uniforms come
from a 64-bit hash of (seed, column, row), normals from Box-Muller and the
exponential from its inverse CDF.  The same seed, size and value sets give the
same rows at any partitioning, and generation is a pure ``spark.range`` plan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.schema import READING_COLUMNS

# Columns drawn from the value sets read from the readings table.
CATEGORICAL = ["region", "weather_condition", "urbanization_level", "economic_activity"]

_MANTISSA = 1 << 53


def uniform(seed: int, stream: int) -> Column:
    """Uniform draw in [0, 1) for each row ``id``, independent per ``stream``."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), F.col("id"))
    return (F.shiftrightunsigned(h, 11).cast("double")) / F.lit(float(_MANTISSA))


def uniform_open(seed: int, stream: int) -> Column:
    """Uniform draw in (0, 1): safe under a logarithm."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), F.col("id"))
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(float(_MANTISSA))


def normal(seed: int, stream: int, mean: float, sd: float) -> Column:
    u1, u2 = uniform_open(seed, stream), uniform(seed, stream + 1000)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return F.lit(mean) + F.lit(sd) * z


def between(seed: int, stream: int, lo: float, hi: float) -> Column:
    return F.lit(lo) + F.lit(hi - lo) * uniform(seed, stream)


def choice(seed: int, stream: int, values: list[str]) -> Column:
    if not values:
        return F.lit(None).cast("string")
    idx = (F.floor(uniform(seed, stream) * F.lit(len(values))) + F.lit(1)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def value_sets(readings: DataFrame) -> dict[str, list[str]]:
    """Distinct non-null values of each categorical column, sorted by code point."""
    sets = {}
    for c in CATEGORICAL:
        sets[c] = sorted(r[0] for r in readings.where(F.col(c).isNotNull()).select(c).distinct().collect())
    return sets


def generate_readings(
    spark: SparkSession,
    value_sets: dict[str, list[str]],
    n: int = 50000,
    start: str = "2025-01-01 00:00:00",
    seed: int = 42,
    num_partitions: int | None = None,
) -> DataFrame:
    """``n`` hourly synthetic readings from ``start``, one per row number.

    Default ranges: voltage normal(220, 5), current 0.5-30,
    consumption 0.1-5, power factor 0.7-1, fair outage coin, temperature 24-35,
    humidity 60-95, rainfall exponential with mean 1.5, wind 2-20, density
    100-5000, income normal(4e6, 1e6), household size 2-6.  Values are rounded
    half to even: income to whole units, temperature, humidity, density and
    household size to one decimal, the rest to two.
    """
    ids = spark.range(0, n, numPartitions=num_partitions) if num_partitions else spark.range(0, n)
    s = seed
    cols = {
        "timestamp": F.timestamp_add("HOUR", F.col("id"), F.lit(start).cast("timestamp_ntz")),
        "meter_id": F.concat(
            F.lit("MTR"), (F.lit(1000) + F.floor(uniform(s, 1) * F.lit(9000))).cast("bigint").cast("string")
        ),
        "region": choice(s, 2, value_sets.get("region", [])),
        "voltage": F.bround(normal(s, 3, 220.0, 5.0), 2),
        "current": F.bround(between(s, 4, 0.5, 30.0), 2),
        "power_consumption": F.bround(between(s, 5, 0.1, 5.0), 2),
        "power_factor": F.bround(between(s, 6, 0.7, 1.0), 2),
        "outage_flag": uniform(s, 7) < F.lit(0.5),
        "temperature": F.bround(between(s, 8, 24.0, 35.0), 1),
        "humidity": F.bround(between(s, 9, 60.0, 95.0), 1),
        "rainfall": F.bround(F.lit(-1.5) * F.log(uniform_open(s, 10)), 2),
        "weather_condition": choice(s, 11, value_sets.get("weather_condition", [])),
        "wind_speed": F.bround(between(s, 12, 2.0, 20.0), 2),
        "population_density": F.bround(between(s, 13, 100.0, 5000.0), 1),
        "urbanization_level": choice(s, 14, value_sets.get("urbanization_level", [])),
        "average_income": F.bround(normal(s, 15, 4_000_000.0, 1_000_000.0), 0),
        "economic_activity": choice(s, 16, value_sets.get("economic_activity", [])),
        "household_size": F.bround(between(s, 17, 2.0, 6.0), 1),
    }
    return ids.select(*[cols[c].alias(c) for c in READING_COLUMNS])
