WITH clean AS (
  SELECT
    timestamp, meter_id, region,
    CASE WHEN isnan(voltage) THEN NULL WHEN voltage < 180 THEN 180.0 WHEN voltage > 240 THEN 240.0 ELSE voltage END AS voltage,
    CASE WHEN isnan(current) THEN NULL ELSE current END AS current,
    power_consumption,
    CASE WHEN isnan(power_factor) THEN NULL WHEN power_factor < 0 THEN 0.0 WHEN power_factor > 1 THEN 1.0 ELSE power_factor END AS power_factor,
    outage_flag,
    CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
    CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
    CASE WHEN isnan(rainfall) THEN NULL ELSE rainfall END AS rainfall,
    weather_condition,
    CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS wind_speed,
    CASE WHEN isnan(population_density) THEN NULL ELSE population_density END AS population_density,
    urbanization_level,
    CASE WHEN isnan(average_income) THEN NULL ELSE average_income END AS average_income,
    economic_activity,
    CASE WHEN isnan(household_size) THEN NULL ELSE household_size END AS household_size,
    received_at,
    strftime(timestamp, '%Y-%m') AS month,
    CAST(timestamp AS DATE) AS date,
    CAST(hour(timestamp) AS INTEGER) AS hour
  FROM meter_readings
  WHERE timestamp IS NOT NULL AND region IS NOT NULL
    AND power_consumption > 0 AND NOT isnan(power_consumption)
),
monthly AS (
  SELECT region, month,
    sum(power_consumption) AS total_kwh,
    avg(power_consumption) AS avg_kwh,
    avg(temperature) AS avg_temp,
    sum(rainfall) AS total_rain,
    CAST(count_if(coalesce(outage_flag, false)) AS BIGINT) AS total_outages,
    CAST(count(*) AS BIGINT) AS total_readings,
    avg(voltage) AS avg_voltage,
    avg(current) AS avg_current,
    avg(power_factor) AS avg_power_factor,
    avg(humidity) AS avg_humidity,
    avg(wind_speed) AS avg_wind_speed
  FROM clean GROUP BY region, month
),
hourly AS (
  SELECT region, hour, avg(power_consumption) AS hourly_avg_kwh, CAST(count(*) AS BIGINT) AS hourly_readings
  FROM clean GROUP BY region, hour
),
per_region AS (SELECT region, sum(total_kwh) AS total FROM monthly GROUP BY region),
curve AS (SELECT hour, avg(hourly_avg_kwh) AS mean_kwh FROM hourly GROUP BY hour)
SELECT 'total_consumption' AS item, 1 AS rank, CAST(NULL AS VARCHAR) AS label, (SELECT sum(total_kwh) FROM monthly) AS value
UNION ALL
SELECT 'avg_consumption', 1, NULL, (SELECT avg(avg_kwh) FROM monthly)
UNION ALL
SELECT 'top_region', CAST(rank AS INTEGER), region, total FROM (
  SELECT *, row_number() OVER (ORDER BY total DESC, region ASC) AS rank FROM per_region) WHERE rank <= 5
UNION ALL
SELECT 'peak_hour', CAST(rank AS INTEGER), CAST(hour AS VARCHAR), mean_kwh FROM (
  SELECT *, row_number() OVER (ORDER BY mean_kwh DESC, hour ASC) AS rank FROM curve) WHERE rank <= 3
