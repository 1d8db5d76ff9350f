"""Second-level reports over gold tables, rankings and reshaping.

Second-level means are **unweighted means of gold rows**: ``avg_monthly_kwh`` of
a region is the mean of its monthly mean readings, not total kWh over total
readings.  Rankings sort on the measure and break ties by the group key.
Ranking windows without a partition run over gold-sized inputs only (one row
per region or hour), never over readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.formatting import mean_label, total_label
from meterlake.functions.measures import agg_corr, agg_count

HOURS = list(range(24))


def regional_performance(monthly: DataFrame) -> DataFrame:
    """Per region over its monthly rows; largest total first, ties by region.

    ``total_annual_*`` span all years despite the name.
    """
    return (
        monthly.groupBy("region")
        .agg(
            F.sum("total_kwh").alias("total_annual_kwh"),
            F.avg("avg_kwh").alias("avg_monthly_kwh"),
            F.avg("avg_temp").alias("avg_temperature"),
            F.sum("total_rain").alias("total_annual_rain"),
            F.sum("total_outages").alias("total_annual_outages"),
            F.sum("total_readings").alias("total_readings"),
        )
        .orderBy(F.desc("total_annual_kwh"), F.asc("region"))
    )


def weather_impact(monthly: DataFrame) -> DataFrame:
    """Per month across regions: mean consumption, temperature, rain and their correlations."""
    return (
        monthly.groupBy("month")
        .agg(
            F.avg("total_kwh").alias("avg_monthly_consumption"),
            F.avg("avg_temp").alias("avg_temperature"),
            F.avg("total_rain").alias("avg_rainfall"),
            agg_corr("total_kwh", "avg_temp").alias("temp_correlation"),
            agg_corr("total_kwh", "total_rain").alias("rain_correlation"),
        )
        .orderBy("month")
    )


def peak_hours(hourly: DataFrame) -> DataFrame:
    """Every hour of day in clock order: mean of regional hourly means and total readings."""
    return (
        hourly.groupBy("hour")
        .agg(
            F.avg("hourly_avg_kwh").alias("avg_consumption"),
            F.sum("hourly_readings").alias("total_readings"),
        )
        .orderBy("hour")
    )


def average_load_curve(hourly: DataFrame) -> DataFrame:
    """Mean over regions of each region's hourly mean consumption."""
    return hourly.groupBy("hour").agg(F.avg("hourly_avg_kwh").alias("avg_consumption")).orderBy("hour")


def overall_stats(monthly: DataFrame) -> DataFrame:
    """One row: total consumption and the unweighted mean of monthly mean readings."""
    return monthly.agg(
        F.sum("total_kwh").alias("total_consumption"),
        F.avg("avg_kwh").alias("avg_consumption"),
    )


def layer_counts(tables: dict[str, DataFrame], label: str = "layer") -> DataFrame:
    """Row count of each named table, stacked as ``(label, row_count)``."""
    parts = [
        df.agg(agg_count().alias("row_count")).select(F.lit(name).alias(label), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _ranked(df: DataFrame, order) -> DataFrame:
    w = Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def regions_by_consumption(silver: DataFrame) -> DataFrame:
    """Regions by total consumption over all months, 1 = largest, ties by region."""
    totals = silver.groupBy("region").agg(F.sum("power_consumption").alias("total_kwh"))
    return _ranked(totals, [F.desc("total_kwh"), F.asc("region")])


def regions_by_temperature(monthly: DataFrame) -> DataFrame:
    """Regions by their unweighted mean of monthly mean temperatures, nulls last."""
    temps = monthly.groupBy("region").agg(F.avg("avg_temp").alias("avg_temp"))
    return _ranked(temps, [F.desc_nulls_last("avg_temp"), F.asc("region")])


def regions_by_outages(silver: DataFrame) -> DataFrame:
    """Regions by flagged outage readings (not episodes), ties by region."""
    totals = silver.groupBy("region").agg(
        F.count_if(F.coalesce("outage_flag", F.lit(False))).alias("total_outages")
    )
    return _ranked(totals, [F.desc("total_outages"), F.asc("region")])


def top_regions(monthly: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` regions with the largest total consumption, with their monthly-mean mean."""
    per_region = monthly.groupBy("region").agg(
        F.sum("total_kwh").alias("total_kwh"), F.avg("avg_kwh").alias("mean_kwh")
    )
    ranked = _ranked(per_region, [F.desc("total_kwh"), F.asc("region")])
    return ranked.where(F.col("rank") <= k)


def top_peak_hours(hourly: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` hours with the highest mean of regional hourly means, ties by hour."""
    curve = average_load_curve(hourly)
    ranked = _ranked(curve, [F.desc("avg_consumption"), F.asc("hour")])
    return ranked.where(F.col("rank") <= k)


def region_hour_pivot(hourly: DataFrame) -> DataFrame:
    """One row per region, columns ``h00``..``h23`` of hourly mean consumption.

    The hour values are listed so the pivot needs no discovery job and the
    schema is the same whatever hours the data holds.
    """
    wide = hourly.groupBy("region").pivot("hour", HOURS).agg(F.first("hourly_avg_kwh"))
    return wide.select("region", *[F.col(str(h)).alias(f"h{h:02d}") for h in HOURS])


def monthly_trend(monthly: DataFrame) -> DataFrame:
    """Data of the monthly trend chart, sorted by region and month."""
    return monthly.select("region", "month", "total_kwh").orderBy("region", "month")


def temperature_vs_consumption(monthly: DataFrame) -> DataFrame:
    """Data of the temperature-against-consumption scatter chart."""
    return monthly.select("region", "month", "avg_temp", "avg_kwh", "total_readings")


def report_labels(monthly: DataFrame, k: int = 5) -> DataFrame:
    """Text labels of the top-regions report."""
    top = top_regions(monthly, k)
    return top.select(
        "rank",
        "region",
        total_label("total_kwh").alias("total_label"),
        mean_label("mean_kwh").alias("mean_label"),
    )


def headline_figures(monthly: DataFrame, hourly: DataFrame) -> DataFrame:
    """Rows of ``(item, rank, label, value)``: totals, top regions and top hours."""
    overall = overall_stats(monthly)
    totals = overall.select(
        F.lit("total_consumption").alias("item"),
        F.lit(1).alias("rank"),
        F.lit(None).cast("string").alias("label"),
        F.col("total_consumption").alias("value"),
    )
    means = overall.select(
        F.lit("avg_consumption").alias("item"),
        F.lit(1).alias("rank"),
        F.lit(None).cast("string").alias("label"),
        F.col("avg_consumption").alias("value"),
    )
    regions = top_regions(monthly, 5).select(
        F.lit("top_region").alias("item"),
        "rank",
        F.col("region").alias("label"),
        F.col("total_kwh").alias("value"),
    )
    hours = top_peak_hours(hourly, 3).select(
        F.lit("peak_hour").alias("item"),
        "rank",
        F.col("hour").cast("string").alias("label"),
        F.col("avg_consumption").alias("value"),
    )
    return totals.unionByName(means).unionByName(regions).unionByName(hours)
