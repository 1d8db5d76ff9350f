"""Runnable jobs: each takes a session and the folder holding the landed tables.

``data_dir`` holds ``meter_readings``, ``reading_uploads`` and
``meter_inspections`` as Parquet datasets.  Each job builds one lazy plan and
returns its result DataFrame; jobs that publish tables write them under a
fresh run folder of the shared checkpoint directory (see ``plans.lake``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.calendar import reading_month
from meterlake.operators import cleaning, comparisons, conformed, estimates, gold, inspections, meters, models, network, patterns, quality, reports, sketches
from meterlake.plans import analysis, incremental, medallion, upload_lake
from meterlake.plans.lake import Lake, fresh_run_dir
from meterlake.sources import csv_uploads, sinks, synthetic, tables


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_readings(spark, data_dir)


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.silver_clean(_readings(spark, data_dir))


def _analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.silver_analysis(_readings(spark, data_dir))


# Cleaning ---------------------------------------------------------------------------


def silver_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis-side silver: clean rows with date, hour, month, year and weekday."""
    return _analysis(spark, data_dir)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many readings fail or are altered by each cleaning rule."""
    return cleaning.cleaning_audit(_readings(spark, data_dir))


# Gold -------------------------------------------------------------------------------


def monthly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold monthly table per region and calendar month."""
    return gold.monthly_consumption(_silver(spark, data_dir))


def monthly_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly consumption with its sample standard deviation."""
    return gold.monthly_variability(_analysis(spark, data_dir))


def daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold daily table per region and calendar date."""
    return gold.daily_consumption(_silver(spark, data_dir))


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals with the largest and smallest single reading."""
    return gold.daily_extremes(_analysis(spark, data_dir))


def hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold hourly table: mean consumption per region and hour of day."""
    return gold.hourly_patterns(_silver(spark, data_dir))


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean, peak, count and spread per region."""
    return gold.hourly_load_profile(_analysis(spark, data_dir))


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading-level correlation of consumption with each weather measure per region."""
    return gold.weather_correlation(_analysis(spark, data_dir))


# Second-level reports ---------------------------------------------------------------


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions ranked by total consumption, with unweighted monthly means."""
    return reports.regional_performance(monthly_consumption(spark, data_dir))


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month across regions: consumption, weather and their correlations."""
    return reports.weather_impact(monthly_consumption(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 24 hours in clock order: mean of regional hourly means and total readings."""
    return reports.peak_hours(hourly_patterns(spark, data_dir))


def regions_by_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions ranked by total consumption."""
    return reports.regions_by_consumption(_silver(spark, data_dir))


def regions_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions ranked by unweighted mean monthly temperature."""
    return reports.regions_by_temperature(monthly_consumption(spark, data_dir))


def regions_by_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions ranked by outage-flagged readings."""
    return reports.regions_by_outages(_silver(spark, data_dir))


def region_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region by hour-of-day matrix of mean consumption."""
    return reports.region_hour_pivot(hourly_patterns(spark, data_dir))


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formatted labels of the top-five regions report."""
    return reports.report_labels(monthly_consumption(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data of the monthly trend chart."""
    return reports.monthly_trend(monthly_variability(spark, data_dir))


def temperature_vs_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data of the temperature against consumption chart."""
    return reports.temperature_vs_consumption(monthly_variability(spark, data_dir))


def overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total consumption and the unweighted mean of monthly means."""
    return reports.overall_stats(monthly_variability(spark, data_dir))


def average_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over regions of each region's hourly mean consumption."""
    return reports.average_load_curve(hourly_load_profile(spark, data_dir))


# Patterns ---------------------------------------------------------------------------


def weekly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption per region and day of week."""
    return patterns.weekly_pattern(_silver(spark, data_dir))


def seasonal_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption per region and month of year."""
    return patterns.seasonal_pattern(_silver(spark, data_dir))


def daily_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour of largest consumption per region and day."""
    return patterns.daily_peak_hour(_silver(spark, data_dir))


def peak_demand_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's highest-consumption day."""
    return patterns.peak_demand_day(_silver(spark, data_dir))


def rolling_daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals with a trailing seven-day mean."""
    return patterns.rolling_daily_consumption(_silver(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of each region's total."""
    return patterns.monthly_growth(_silver(spark, data_dir))


def load_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak and trough hour and load factor per region."""
    return patterns.load_balance(hourly_patterns(spark, data_dir))


def urbanization_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption and outage rate per urbanisation level."""
    return patterns.urbanization_impact(_silver(spark, data_dir))


def economic_activity_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption and outage rate per economic sector."""
    return patterns.economic_activity_impact(_silver(spark, data_dir))


def weather_condition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption and outage rate per weather condition."""
    return patterns.weather_condition_impact(_silver(spark, data_dir))


def consumption_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per region in half-kWh bins."""
    return patterns.consumption_histogram(_silver(spark, data_dir))


def consumption_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-month totals with region subtotals and a grand total."""
    return patterns.consumption_rollup(_silver(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late readings land, per region and month."""
    clean = cleaning.clean_rows(_readings(spark, data_dir)).withColumn("month", reading_month())
    return patterns.late_arrival_report(clean)


# Meters -----------------------------------------------------------------------------


def meter_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily consumption per meter."""
    return meters.meter_daily_load(_silver(spark, data_dir))


def meter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-meter span, readings, regions seen and positive consumption."""
    return meters.meter_summary(_readings(spark, data_dir))


def top_meters_by_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest-consuming meters of each region."""
    return meters.top_meters_by_consumption(_silver(spark, data_dir))


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outage episodes per meter from per-reading flags."""
    return meters.outage_episodes(_readings(spark, data_dir))


def outage_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and length of outage episodes per region and month, to track supply reliability."""
    return meters.outage_duration_stats(_readings(spark, data_dir))


def area_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages that hit several meters of a region at once, to tell network faults from faults of single meters."""
    return network.area_outages(_readings(spark, data_dir))


def meter_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each meter's consumption level changed most lastingly."""
    return comparisons.meter_level_shifts(meter_daily_load(spark, data_dir))


def meter_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's mean reading beside those of similar meters in its region."""
    return comparisons.meter_peer_comparison(conformed_readings(spark, data_dir))


def missing_reading_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated consumption of the readings that arrived without one."""
    return estimates.missing_reading_estimates(_readings(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps over two hours in each meter's reading series."""
    return meters.reading_gaps(_readings(spark, data_dir))


def latest_reading_per_meter_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently received reading per meter and reading time."""
    return meters.latest_reading_per_meter_time(_readings(spark, data_dir))


def reading_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readings with their number of copies."""
    return meters.reading_dedup(_readings(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-sent copies and conflicting re-reads in the raw readings."""
    return meters.duplicate_report(_readings(spark, data_dir))


def consumption_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings over three sample deviations from their region's mean."""
    return meters.consumption_anomalies(_silver(spark, data_dir))


def meter_consumption_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings over three sample deviations from their meter's mean."""
    return meters.meter_consumption_anomalies(_silver(spark, data_dir))


# Sketches ---------------------------------------------------------------------------


def approx_distinct_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct meters per region and month."""
    return sketches.approx_distinct_meters(_silver(spark, data_dir))


def consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of reading size per region."""
    return sketches.consumption_quantiles(_silver(spark, data_dir))


def approx_heavy_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters with an outsized share of readings."""
    return sketches.approx_heavy_meters(_readings(spark, data_dir))


# Inspections and audits -------------------------------------------------------------


def inspection_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspection forms with normalised verdicts and re-submissions collapsed."""
    return inspections.inspection_clean(tables.read_inspections(spark, data_dir))


def inspection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly inspection outcomes per verdict."""
    return inspections.inspection_summary(inspection_clean(spark, data_dir))


def upload_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header, line counts and malformed lines of each upload file."""
    return quality.upload_file_audit(tables.read_uploads(spark, data_dir))


def region_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region spellings that differ only by case, spaces or Unicode form."""
    return quality.region_spelling_audit(_readings(spark, data_dir))


def meter_region_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters seen under more than one region, to repair meter home regions."""
    return quality.meter_region_mismatch(_readings(spark, data_dir))


# Sources ----------------------------------------------------------------------------


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload files read with inferred column types, the reading time parsed."""
    return csv_uploads.csv_scan_inferred(tables.read_uploads(spark, data_dir), timestamp_cols=["timestamp"])


def table_or_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings from the readings table if it exists, else parsed from the CSV uploads."""
    return tables.table_or_csv_scan(
        spark, tables.table_path(data_dir, tables.READINGS), lambda: tables.read_uploads(spark, data_dir)
    )


# Publishing jobs --------------------------------------------------------------------
# Given a lake, the layer jobs replace its tables.  Without one they write under a
# fresh run folder of the shared checkpoint directory and register the tables in
# namespaces unique to the run.


def bronze_ingest(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """CSV upload files parsed with the fixed schema and published as the bronze table."""
    lake = lake or Lake.fresh(spark, "bronze")
    return medallion.publish_bronze(spark, tables.read_uploads(spark, data_dir), lake)


def silver_clean(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Clean readings published as silver, partitioned by year and month."""
    lake = lake or Lake.fresh(spark, "silver")
    return medallion.publish_silver(spark, _readings(spark, data_dir), lake)


def silver_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic cleaning variant written as silver Parquet."""
    run = fresh_run_dir(spark, "silver-basic")
    return medallion.publish_silver_basic(spark, _readings(spark, data_dir), f"{run}/silver/basic")


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that cleaning drops, with the first rule each failed, quarantined beside silver."""
    lake = Lake.fresh(spark, "rejects")
    return medallion.publish_rejects(spark, _readings(spark, data_dir), lake)


def basic_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic silver then its monthly summary, zero and negative readings included."""
    return medallion.basic_medallion(spark, _readings(spark, data_dir), fresh_run_dir(spark, "basic"))


def gold_base(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Addable measures per region, date and hour, with the gold tables published from them."""
    lake = lake or Lake.fresh(spark, "gold-base")
    medallion.publish_gold(spark, _silver(spark, data_dir), lake)
    return spark.table(lake.table(medallion.GOLD, "base"))


def conformed_readings(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """One trusted reading per meter and time; removed rows go to a quarantine with their reason."""
    return medallion.publish_conformed(spark, _readings(spark, data_dir), lake or Lake.fresh(spark, "conformed"))[0]


def meter_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly consumption of every meter with gaps of up to a day filled."""
    return conformed.hourly_series(conformed_readings(spark, data_dir))


def inspection_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean consumption in the 90 days before and after each inspection."""
    clean = inspections.inspection_clean(tables.read_inspections(spark, data_dir))
    return inspections.inspection_impact(clean, cleaning.clean_rows(_readings(spark, data_dir)))


def lake_upload_refresh(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """The monthly gold table of a lake after it took in the upload files that it lacked."""
    return upload_lake.refresh_from_uploads(spark, tables.read_uploads(spark, data_dir), lake or Lake.fresh(spark, "upload-lake"))


def gold_publish(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """The three gold tables published from silver, with their row counts."""
    lake = lake or Lake.fresh(spark, "gold")
    return medallion.gold_counts(medallion.publish_gold(spark, _silver(spark, data_dir), lake))


def views_publish(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """The three analytics views over freshly published gold tables, with their row counts."""
    lake = lake or Lake.fresh(spark, "views")
    medallion.publish_gold(spark, _silver(spark, data_dir), lake)
    return medallion.view_counts(medallion.publish_views(spark, lake))


def full_refresh(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Raw CSV uploads to bronze, silver, gold and views; each layer's row count."""
    lake = lake or Lake.fresh(spark, "refresh")
    return medallion.full_refresh(spark, tables.read_uploads(spark, data_dir), lake)


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis aggregates exported, then headline figures and rankings."""
    headline, exports = analysis.analysis_report(spark, _analysis(spark, data_dir), fresh_run_dir(spark, "analysis"))
    analysis.log_failed_exports(exports)
    return headline


def gold_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export of the analysis aggregates as CSV and Parquet, one row per export attempt."""
    frames = analysis.analysis_frames(_analysis(spark, data_dir))
    results = analysis.gold_export(frames, fresh_run_dir(spark, "export"))
    return analysis.export_report(spark, results)


# Models -----------------------------------------------------------------------------


def region_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-region feature table for clustering."""
    return models.region_profile(_silver(spark, data_dir))


def region_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions grouped into three activity clusters."""
    return models.region_clusters(region_profile(spark, data_dir))


def meter_load_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters in five segments by the shape of their daily load; the segments' mean curves are written beside silver."""
    clean = cleaning.clean_rows(_readings(spark, data_dir))
    segments, curves = models.meter_load_segments(clean)
    sinks.parquet_sink(curves, Lake.fresh(spark, "segments").path(medallion.GOLD, "segment_curves"))
    return segments


def consumption_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-region linear model of consumption on the weather measures."""
    return models.consumption_regression(_silver(spark, data_dir))


def consumption_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day daily consumption forecast per region."""
    return models.consumption_forecast(_silver(spark, data_dir))


def tamper_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tamper or fault score of every meter, trained on inspection verdicts."""
    return models.tamper_classifier(_readings(spark, data_dir), tables.read_inspections(spark, data_dir))


def incremental_monthly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly gold table kept by folding arrival days in by upsert."""
    run = fresh_run_dir(spark, "monthly-merge")
    readings = _readings(spark, data_dir)
    return incremental.incremental_refresh(spark, readings, f"{run}/monthly")


def generate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """50,000 repeatable synthetic readings using the value sets of the landed readings."""
    return synthetic.generate_readings(spark, synthetic.value_sets(_readings(spark, data_dir)))


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five regions with the largest total consumption and their monthly-mean mean."""
    return reports.top_regions(monthly_variability(spark, data_dir))


def top_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three hours with the highest mean regional load."""
    return reports.top_peak_hours(hourly_load_profile(spark, data_dir))


def voltage_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply quality per region and month: voltage and power factor out of range."""
    clean = cleaning.clean_rows(_readings(spark, data_dir)).withColumn("month", reading_month())
    return quality.voltage_quality_report(clean)


def feeder_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how much of the readings the busiest meter carries."""
    return meters.feeder_share_report(_readings(spark, data_dir))
