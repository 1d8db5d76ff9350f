WITH d AS (SELECT timestamp, meter_id, region, voltage, current, power_consumption, power_factor, outage_flag, temperature, humidity, rainfall, weather_condition, wind_speed, population_density, urbanization_level, average_income, economic_activity, household_size, received_at, count(*) AS copies FROM meter_readings GROUP BY ALL),
k AS (
  SELECT meter_id, timestamp, count(DISTINCT power_consumption) AS n_values
  FROM meter_readings WHERE meter_id IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY meter_id, timestamp)
SELECT
  CAST((SELECT count(*) FROM meter_readings) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM d) AS BIGINT) AS distinct_rows,
  CAST((SELECT count(*) FROM meter_readings) - (SELECT count(*) FROM d) AS BIGINT) AS repeated_rows,
  CAST((SELECT count(*) FROM k WHERE n_values > 1) AS BIGINT) AS conflicting_keys
