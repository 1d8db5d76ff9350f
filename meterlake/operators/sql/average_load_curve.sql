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
h AS (SELECT region, hour, avg(power_consumption) AS hourly_avg_kwh FROM clean GROUP BY region, hour)
SELECT hour, avg(hourly_avg_kwh) AS avg_consumption FROM h GROUP BY hour ORDER BY hour
