"""Data quality audits: upload files and region spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.functions.calendar import STRICT_TIMESTAMP_TEXT_PATTERN, parse_timestamp
from meterlake.functions.csv_fields import field_count, split_line
from meterlake.functions.measures import agg_count
from meterlake.schema import CSV_HEADER, READING_COLUMNS
from meterlake.sources.csv_uploads import HEADER_LINE_NO


def upload_file_audit(uploads: DataFrame) -> DataFrame:
    """Per upload file: header check, line counts, malformed lines and bad timestamps.

    One aggregate over the lines; the field count of a line is its commas
    outside double quotes plus one.
    """
    n = len(READING_COLUMNS)
    is_data = (F.col("line_no") != HEADER_LINE_NO) & (F.length("line") > 0)
    fields = field_count("line")
    first_field = split_line("line", ["first"])["first"]
    bad_ts = first_field.isNull() | parse_timestamp(first_field, STRICT_TIMESTAMP_TEXT_PATTERN).isNull()
    return uploads.groupBy("file_name").agg(
        agg_count().alias("lines"),
        F.coalesce(F.max(F.when(F.col("line_no") == HEADER_LINE_NO, F.col("line") == CSV_HEADER)), F.lit(False)).alias("has_header"),
        F.count_if(F.length("line") == 0).alias("empty_lines"),
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_data & (fields < n)).alias("short_lines"),
        F.count_if(is_data & (fields > n)).alias("long_lines"),
        F.count_if(is_data & bad_ts).alias("bad_timestamps"),
    )


@F.pandas_udf(T.StringType())
def normalize_region_text(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())


def region_spelling_audit(readings: DataFrame) -> DataFrame:
    """Each exact region spelling with its normal form (NFC, trimmed, lower case) and variants.

    Spellings are counted first, so the Unicode normalisation runs once per
    distinct spelling, not per reading.
    """
    spellings = readings.where(F.col("region").isNotNull()).groupBy("region").agg(
        agg_count().alias("readings")
    )
    spellings = spellings.withColumn("normalized", normalize_region_text("region"))
    w = Window.partitionBy("normalized")
    return spellings.select(
        "region", "normalized", "readings", F.count(F.lit(1)).over(w).alias("variants")
    )


def meter_region_mismatch(readings: DataFrame) -> DataFrame:
    """Meters whose rows name more than one region, after normalising spellings, with the rows of each.

    Rows are counted per meter and exact spelling first, so the normalisation
    runs once per pair and a hot meter is a few rows.
    """
    keyed = readings.where(F.col("meter_id").isNotNull() & F.col("region").isNotNull())
    pairs = keyed.groupBy("meter_id", "region").agg(agg_count().alias("readings"))
    forms = (
        pairs.withColumn("normalized", normalize_region_text("region"))
        .groupBy("meter_id", "normalized")
        .agg(F.sum("readings").alias("readings"))
    )
    seen = F.count(F.lit(1)).over(Window.partitionBy("meter_id"))
    return forms.withColumn("_forms", seen).where(F.col("_forms") > 1).drop("_forms")


def voltage_quality_report(clean: DataFrame, low_power_factor: float = 0.85) -> DataFrame:
    """Supply quality per region and month from raw values, before any clamping.

    ``clean`` holds clean rows with a ``month`` column and voltage and power
    factor as received (NaN counts as missing).  Shares are of the rows with a
    value: under 180 V, over 240 V, power factor below ``low_power_factor``
    and power factor outside 0..1.
    """
    v = F.nanvl(F.col("voltage"), F.lit(None).cast("double"))
    pf = F.nanvl(F.col("power_factor"), F.lit(None).cast("double"))
    return clean.groupBy("region", "month").agg(
        agg_count().alias("readings"),
        F.count(v).alias("voltage_readings"),
        F.avg(v).alias("mean_voltage"),
        F.try_divide(F.count_if(v < 180).cast("double"), F.count(v).cast("double")).alias("under_voltage_share"),
        F.try_divide(F.count_if(v > 240).cast("double"), F.count(v).cast("double")).alias("over_voltage_share"),
        F.avg(pf).alias("mean_power_factor"),
        F.try_divide(F.count_if(pf < low_power_factor).cast("double"), F.count(pf).cast("double")).alias(
            "low_power_factor_share"
        ),
        F.try_divide(F.count_if((pf < 0) | (pf > 1)).cast("double"), F.count(pf).cast("double")).alias(
            "invalid_power_factor_share"
        ),
    )
