"""The three cleaning variants of silver, the reject quarantine and the cleaning audit.

* ``silver_clean``: the published silver table (calendar keys and a kWh alias).
* ``silver_analysis``: the analysis-side variant with a weekday key.
* ``silver_basic``: keeps zero and negative consumption and adds no keys.

All variants turn NaN into null first, so NaN never passes ``> 0`` and never
clamps to a bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.calendar import (
    reading_date,
    reading_hour,
    reading_month,
    reading_weekday,
    reading_year,
)
from meterlake.functions.values import clamp, is_clean_reading, is_number, nan_to_null
from meterlake.schema import (
    DOUBLE_COLUMNS,
    LANDED_COLUMNS,
    POWER_FACTOR_BOUNDS,
    READING_COLUMNS,
    VOLTAGE_BOUNDS,
)


def drop_missing(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Drops rows where a required column is null (or NaN for doubles)."""
    required = required or ["timestamp", "region", "power_consumption"]
    cond = F.lit(True)
    for c in required:
        dtype = dict(df.dtypes)[c]
        cond = cond & (is_number(c) if dtype in ("double", "float") else F.col(c).isNotNull())
    return df.where(cond)


def keep_positive(df: DataFrame, column: str = "power_consumption") -> DataFrame:
    """Keeps rows whose value is a number strictly above zero."""
    return df.where((F.col(column) > 0) & ~F.isnan(column))


def clean_rows(readings: DataFrame) -> DataFrame:
    """Rows with a time, a region and a positive, non-NaN consumption; values untouched.

    The same rule as ``is_clean_reading``, applied as its two steps.
    """
    return keep_positive(drop_missing(readings))


def normalize_values(df: DataFrame) -> DataFrame:
    """NaN becomes null in every double column; voltage and power factor are clamped."""
    present = [c for c in DOUBLE_COLUMNS if c in df.columns]
    df = df.withColumns({c: nan_to_null(c) for c in present})
    return df.withColumns(
        {
            "voltage": clamp("voltage", *VOLTAGE_BOUNDS),
            "power_factor": clamp("power_factor", *POWER_FACTOR_BOUNDS),
        }
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """Clean rows with normalized values: the 18 reading columns, arrival time dropped."""
    return normalize_values(clean_rows(readings).select(*READING_COLUMNS))


def silver_clean(readings: DataFrame) -> DataFrame:
    """Silver as published: clean readings plus date, hour, kWh alias, year and month."""
    return clean_readings(readings).withColumns(
        {
            "date": reading_date(),
            "hour": reading_hour(),
            "power_consumption_kwh": F.col("power_consumption"),
            "year": reading_year(),
            "month": reading_month(),
        }
    )


def silver_analysis(readings: DataFrame) -> DataFrame:
    """Analysis-side silver: clean readings plus date, hour, month, year and weekday."""
    return clean_readings(readings).withColumns(
        {
            "date": reading_date(),
            "hour": reading_hour(),
            "month": reading_month(),
            "year": reading_year(),
            "day_of_week": reading_weekday(),
        }
    )


def silver_basic(readings: DataFrame) -> DataFrame:
    """Basic silver: drop rows missing time, region or consumption; keep zero and negatives."""
    return normalize_values(drop_missing(readings).select(*READING_COLUMNS))


# Reject reasons, in the order they are checked.
REJECT_REASONS = ["null_timestamp", "null_region", "null_consumption", "nonpositive_consumption"]


def reject_reason():
    kwh = F.col("power_consumption")
    return (
        F.when(F.col("timestamp").isNull(), "null_timestamp")
        .when(F.col("region").isNull(), "null_region")
        .when(kwh.isNull() | F.isnan(kwh), "null_consumption")
        .when(kwh <= 0, "nonpositive_consumption")
    )


def silver_rejects(readings: DataFrame) -> DataFrame:
    """Rows that cleaning drops, unchanged, with the first rule each one failed."""
    cols = [c for c in LANDED_COLUMNS if c in readings.columns]
    return (
        readings.select(*cols)
        .withColumn("reject_reason", reject_reason())
        .where(F.col("reject_reason").isNotNull())
    )


def cleaning_audit(readings: DataFrame) -> DataFrame:
    """How many readings fail or are altered by each cleaning rule, in one pass.

    Range checks count clean rows only; NaN never counts as out of range.
    """
    kwh = F.col("power_consumption")
    clean = is_clean_reading()
    v, pf = F.col("voltage"), F.col("power_factor")
    counts = readings.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamp"),
        F.count_if(F.col("region").isNull()).alias("null_region"),
        F.count_if(kwh.isNull() | F.isnan(kwh)).alias("null_consumption"),
        F.count_if((kwh <= 0) & ~F.isnan(kwh)).alias("nonpositive_consumption"),
        F.count_if(clean & (v < VOLTAGE_BOUNDS[0])).alias("voltage_below"),
        F.count_if(clean & (v > VOLTAGE_BOUNDS[1]) & ~F.isnan(v)).alias("voltage_above"),
        F.count_if(clean & (pf < POWER_FACTOR_BOUNDS[0])).alias("power_factor_below"),
        F.count_if(clean & (pf > POWER_FACTOR_BOUNDS[1]) & ~F.isnan(pf)).alias("power_factor_above"),
        F.count_if(clean).alias("rows_out"),
    )
    names = counts.columns
    stack = "stack({n}, {pairs}) as (check, row_count)".format(
        n=len(names), pairs=", ".join(f"'{c}', `{c}`" for c in names)
    )
    return counts.selectExpr(stack)
