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
hourly AS (
  SELECT region, hour, avg(power_consumption) AS hourly_avg_kwh, CAST(count(*) AS BIGINT) AS hourly_readings
  FROM clean GROUP BY region, hour
)
SELECT region,
  max(CASE WHEN hour = 0 THEN hourly_avg_kwh END) AS h00,
  max(CASE WHEN hour = 1 THEN hourly_avg_kwh END) AS h01,
  max(CASE WHEN hour = 2 THEN hourly_avg_kwh END) AS h02,
  max(CASE WHEN hour = 3 THEN hourly_avg_kwh END) AS h03,
  max(CASE WHEN hour = 4 THEN hourly_avg_kwh END) AS h04,
  max(CASE WHEN hour = 5 THEN hourly_avg_kwh END) AS h05,
  max(CASE WHEN hour = 6 THEN hourly_avg_kwh END) AS h06,
  max(CASE WHEN hour = 7 THEN hourly_avg_kwh END) AS h07,
  max(CASE WHEN hour = 8 THEN hourly_avg_kwh END) AS h08,
  max(CASE WHEN hour = 9 THEN hourly_avg_kwh END) AS h09,
  max(CASE WHEN hour = 10 THEN hourly_avg_kwh END) AS h10,
  max(CASE WHEN hour = 11 THEN hourly_avg_kwh END) AS h11,
  max(CASE WHEN hour = 12 THEN hourly_avg_kwh END) AS h12,
  max(CASE WHEN hour = 13 THEN hourly_avg_kwh END) AS h13,
  max(CASE WHEN hour = 14 THEN hourly_avg_kwh END) AS h14,
  max(CASE WHEN hour = 15 THEN hourly_avg_kwh END) AS h15,
  max(CASE WHEN hour = 16 THEN hourly_avg_kwh END) AS h16,
  max(CASE WHEN hour = 17 THEN hourly_avg_kwh END) AS h17,
  max(CASE WHEN hour = 18 THEN hourly_avg_kwh END) AS h18,
  max(CASE WHEN hour = 19 THEN hourly_avg_kwh END) AS h19,
  max(CASE WHEN hour = 20 THEN hourly_avg_kwh END) AS h20,
  max(CASE WHEN hour = 21 THEN hourly_avg_kwh END) AS h21,
  max(CASE WHEN hour = 22 THEN hourly_avg_kwh END) AS h22,
  max(CASE WHEN hour = 23 THEN hourly_avg_kwh END) AS h23
FROM hourly GROUP BY region
