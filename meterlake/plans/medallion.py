"""The medallion refresh: raw CSV lines to bronze, silver, gold and analytics views.

Each step replaces its layer (full refresh), registers it in the catalog and
returns the published table as read back, so later steps read what was written
rather than recomputing it.  Row counts are taken from the written tables.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import base, cleaning, conformed, gold, reports
from meterlake.plans.concurrent import raise_first, run_all
from meterlake.plans.lake import Lake
from meterlake.schema import LANDED_COLUMNS
from meterlake.sources import catalog, csv_uploads, sinks

log = logging.getLogger(__name__)

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"


def _databases(spark: SparkSession, lake: Lake, layers: list[str]) -> None:
    catalog.create_databases(spark, [lake.database(x) for x in layers], lake.root)


def publish_bronze(spark: SparkSession, uploads: DataFrame, lake: Lake) -> DataFrame:
    """Upload lines parsed with the fixed reading schema, written and registered unchanged."""
    bronze = csv_uploads.csv_scan_typed(uploads)
    path = lake.path(BRONZE, "raw_data")
    sinks.parquet_sink(bronze, path)
    _databases(spark, lake, [BRONZE])
    name = lake.table(BRONZE, "raw_data")
    catalog.register_table(spark, name, path, bronze)
    return spark.table(name)


def publish_silver(spark: SparkSession, bronze: DataFrame, lake: Lake) -> DataFrame:
    """Cleaned readings with calendar keys, partitioned by year and month.

    The whole dataset is replaced and the catalog's partitions are synced, so a
    month that disappeared from the input disappears from the table too.
    """
    silver = cleaning.silver_clean(bronze)
    path = lake.path(SILVER, "cleaned_data")
    sinks.partitioned_sink(silver, path, by=("year", "month"))
    _databases(spark, lake, [SILVER])
    name = lake.table(SILVER, "cleaned_data")
    catalog.register_table(spark, name, path, silver, partition_by=("year", "month"))
    catalog.recover_partitions(spark, name)
    return spark.table(name)


def gold_frames(measures: DataFrame) -> dict[str, DataFrame]:
    """The gold tables by name, from the gold base."""
    return {
        "monthly_consumption": base.monthly_consumption(measures),
        "daily_consumption": base.daily_consumption(measures),
        "hourly_patterns": base.hourly_patterns(measures),
    }


def publish_base(spark: SparkSession, silver: DataFrame, lake: Lake) -> DataFrame:
    """The gold base written and registered, replacing an earlier copy: the only step that reads the readings."""
    measures = base.gold_base(silver)
    path = lake.path(GOLD, "base")
    sinks.parquet_sink(measures, path)
    _databases(spark, lake, [GOLD])
    catalog.register_table(spark, lake.table(GOLD, "base"), path, measures)
    return spark.table(lake.table(GOLD, "base"))


def publish_gold(spark: SparkSession, silver: DataFrame, lake: Lake) -> dict[str, DataFrame]:
    """Writes and registers the monthly, daily and hourly gold tables (64-bit counts), all from the gold base.

    The three writes are independent and run concurrently; any failure is
    raised after all have finished, before anything is registered.
    """
    frames = gold_frames(publish_base(spark, silver, lake))
    writes = {t: partial(sinks.parquet_sink, df, lake.path(GOLD, t)) for t, df in frames.items()}
    raise_first(run_all(writes))
    out = {}
    for table, df in frames.items():
        name = lake.table(GOLD, table)
        catalog.register_table(spark, name, lake.path(GOLD, table), df)
        out[table] = spark.table(name)
    return out


def gold_counts(gold_tables: dict[str, DataFrame]) -> DataFrame:
    return reports.layer_counts(gold_tables, label="table_name")


# View definitions over the gold tables; {monthly} and {hourly} are table names.
REGIONAL_PERFORMANCE_VIEW = """
SELECT region,
       SUM(total_kwh) AS total_annual_kwh,
       AVG(avg_kwh) AS avg_monthly_kwh,
       AVG(avg_temp) AS avg_temperature,
       SUM(total_rain) AS total_annual_rain,
       SUM(total_outages) AS total_annual_outages,
       SUM(total_readings) AS total_readings
FROM {monthly}
GROUP BY region
ORDER BY total_annual_kwh DESC, region ASC
"""

WEATHER_IMPACT_VIEW = """
SELECT month,
       AVG(total_kwh) AS avg_monthly_consumption,
       AVG(avg_temp) AS avg_temperature,
       AVG(total_rain) AS avg_rainfall,
       {temp_corr} AS temp_correlation,
       {rain_corr} AS rain_correlation
FROM {monthly}
GROUP BY month
ORDER BY month
"""

PEAK_HOURS_VIEW = """
SELECT hour,
       AVG(hourly_avg_kwh) AS avg_consumption,
       SUM(hourly_readings) AS total_readings
FROM {hourly}
GROUP BY hour
ORDER BY hour
"""


def _corr_sql(x: str, y: str) -> str:
    """Pearson correlation that is null, not an error, for a constant side or one pair."""
    r = f"try_divide(regr_sxy({y}, {x}), sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))"
    return f"CASE WHEN {r} IS NOT NULL THEN greatest(-1.0D, least(1.0D, {r})) END"


def publish_views(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """Creates or replaces the three analytics views over the gold tables."""
    monthly = catalog.quote(lake.table(GOLD, "monthly_consumption"))
    hourly = catalog.quote(lake.table(GOLD, "hourly_patterns"))
    texts = {
        "regional_performance": REGIONAL_PERFORMANCE_VIEW.format(monthly=monthly),
        "weather_impact": WEATHER_IMPACT_VIEW.format(
            monthly=monthly,
            temp_corr=_corr_sql("total_kwh", "avg_temp"),
            rain_corr=_corr_sql("total_kwh", "total_rain"),
        ),
        "peak_hours": PEAK_HOURS_VIEW.format(hourly=hourly),
    }
    out = {}
    for view, text in texts.items():
        name = lake.table(GOLD, view)
        catalog.create_view(spark, name, text)
        out[view] = spark.table(name)
    return out


def view_counts(views: dict[str, DataFrame]) -> DataFrame:
    return reports.layer_counts(views, label="view_name")


def regional_report(views: dict[str, DataFrame]) -> list[str]:
    """A line for each region of the regional performance view, the largest consumer first."""
    rows = views["regional_performance"].orderBy(F.desc("total_annual_kwh"), "region").collect()
    return [f"{r.region}: {r.total_annual_kwh:,.2f} kWh in {r.total_readings:,} readings, {r.total_annual_outages:,} in outages" for r in rows]


def full_refresh(spark: SparkSession, uploads: DataFrame, lake: Lake) -> DataFrame:
    """Raw CSV lines to bronze, silver, gold and views, in order; then each layer's row count.

    Regional performance (one line a region) is reported to the log.

    A failing step raises and stops the refresh; every layer is replaced on
    each run, so a second run over the same input gives the same tables.
    """
    bronze = publish_bronze(spark, uploads, lake)
    silver = publish_silver(spark, bronze, lake)
    gold_tables = publish_gold(spark, silver, lake)
    for line in regional_report(publish_views(spark, lake)):
        log.info("regional performance: %s", line)
    return reports.layer_counts(
        {
            "bronze": bronze,
            "silver": silver,
            "gold_monthly": gold_tables["monthly_consumption"],
            "gold_daily": gold_tables["daily_consumption"],
            "gold_hourly": gold_tables["hourly_patterns"],
        }
    )


def publish_silver_basic(spark: SparkSession, readings: DataFrame, path: str) -> DataFrame:
    """Basic silver written as Parquet (replacing any earlier copy) and read back."""
    sinks.parquet_sink(cleaning.silver_basic(readings), path)
    return spark.read.parquet(path)


def basic_medallion(spark: SparkSession, readings: DataFrame, root: str) -> DataFrame:
    """The basic three-layer run: basic silver, then its monthly summary, both as Parquet."""
    silver = publish_silver_basic(spark, readings, f"{root.rstrip('/')}/silver/basic")
    summary_path = f"{root.rstrip('/')}/gold/monthly_summary"
    sinks.parquet_sink(gold.monthly_summary(silver), summary_path)
    return spark.read.parquet(summary_path)


def publish_conformed(spark: SparkSession, readings: DataFrame, lake: Lake) -> tuple[DataFrame, DataFrame]:
    """The repaired readings and the quarantine, written in one run; returns both tables.

    Each row of the quarantine stands for ``copies`` equal rows that were removed for its
    ``reason``: repaired rows and removed copies add up to the input.
    """
    path = lake.path(SILVER, "conformed")
    judged = conformed.conform_readings(readings)
    judged.write.mode("overwrite").partitionBy("outcome").parquet(path)
    written = spark.read.schema(judged.schema).parquet(path)
    return (
        written.where(F.col("outcome") == conformed.KEPT).select(*LANDED_COLUMNS),
        written.where(F.col("outcome") == conformed.REMOVED).select(*LANDED_COLUMNS, "reason", "copies"),
    )


def publish_rejects(spark: SparkSession, readings: DataFrame, lake: Lake) -> DataFrame:
    """Readings that cleaning drops, with their reason, written beside silver."""
    path = lake.path(SILVER, "rejects")
    sinks.parquet_sink(cleaning.silver_rejects(readings), path)
    return spark.read.parquet(path)
