"""The meter reading schema and the cleaning constants shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 reading columns of the source system, in their documented order.
READING_FIELDS: list[tuple[str, T.DataType]] = [
    ("timestamp", T.TimestampNTZType()),
    ("meter_id", T.StringType()),
    ("region", T.StringType()),
    ("voltage", T.DoubleType()),
    ("current", T.DoubleType()),
    ("power_consumption", T.DoubleType()),
    ("power_factor", T.DoubleType()),
    ("outage_flag", T.BooleanType()),
    ("temperature", T.DoubleType()),
    ("humidity", T.DoubleType()),
    ("rainfall", T.DoubleType()),
    ("weather_condition", T.StringType()),
    ("wind_speed", T.DoubleType()),
    ("population_density", T.DoubleType()),
    ("urbanization_level", T.StringType()),
    ("average_income", T.DoubleType()),
    ("economic_activity", T.StringType()),
    ("household_size", T.DoubleType()),
]

READING_COLUMNS: list[str] = [name for name, _ in READING_FIELDS]

READING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in READING_FIELDS])

# Landed readings carry the arrival time after the 18 reading columns.
RECEIVED_AT = "received_at"
LANDED_COLUMNS: list[str] = READING_COLUMNS + [RECEIVED_AT]
LANDED_SCHEMA = T.StructType(
    list(READING_SCHEMA.fields) + [T.StructField(RECEIVED_AT, T.TimestampNTZType(), True)]
)

DOUBLE_COLUMNS: list[str] = [n for n, t in READING_FIELDS if isinstance(t, T.DoubleType)]
TEXT_COLUMNS: list[str] = [n for n, t in READING_FIELDS if isinstance(t, T.StringType)]

# Rows missing any of these are dropped by every cleaning variant.
REQUIRED_COLUMNS: list[str] = ["power_consumption", "region", "timestamp"]

# Plausible ranges: readings outside them are moved to the nearer bound.
VOLTAGE_BOUNDS: tuple[float, float] = (180.0, 240.0)
POWER_FACTOR_BOUNDS: tuple[float, float] = (0.0, 1.0)

# The header line of an upload file: the 18 reading column names joined by commas.
CSV_HEADER: str = ",".join(READING_COLUMNS)

# Calendar columns appended by the cleaning variants.
SILVER_CLEAN_EXTRA: list[str] = ["date", "hour", "power_consumption_kwh", "year", "month"]
SILVER_ANALYSIS_EXTRA: list[str] = ["date", "hour", "month", "year", "day_of_week"]
