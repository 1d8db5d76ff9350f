-- Addable measures of clean readings per region, date and hour.
WITH clean AS (
    SELECT *,
           CASE WHEN isnan(voltage) THEN NULL ELSE greatest(180, least(240, voltage)) END AS v,
           CASE WHEN isnan(power_factor) THEN NULL ELSE greatest(0, least(1, power_factor)) END AS pf
    FROM meter_readings
    WHERE "timestamp" IS NOT NULL AND region IS NOT NULL AND power_consumption > 0 AND NOT isnan(power_consumption)
)
SELECT region, CAST("timestamp" AS DATE) AS date, CAST(hour("timestamp") AS INTEGER) AS hour,
       count(*) AS readings, count(*) FILTER (outage_flag) AS outages,
       sum(power_consumption) AS kwh_sum, sum(power_consumption * power_consumption) AS kwh_square_sum,
       min(power_consumption) AS kwh_min, max(power_consumption) AS kwh_max,
       coalesce(sum(v) FILTER (voltage IS NOT NULL), 0.0) AS voltage_sum, count(v) FILTER (voltage IS NOT NULL) AS voltage_count,
       coalesce(sum("current"), 0.0) AS current_sum, count("current") AS current_count,
       coalesce(sum(pf) FILTER (power_factor IS NOT NULL), 0.0) AS power_factor_sum, count(pf) FILTER (power_factor IS NOT NULL) AS power_factor_count,
       coalesce(sum(temperature), 0.0) AS temperature_sum, count(temperature) AS temperature_count,
       coalesce(sum(humidity), 0.0) AS humidity_sum, count(humidity) AS humidity_count,
       coalesce(sum(rainfall), 0.0) AS rainfall_sum, count(rainfall) AS rainfall_count,
       coalesce(sum(wind_speed), 0.0) AS wind_speed_sum, count(wind_speed) AS wind_speed_count
FROM clean
GROUP BY ALL
