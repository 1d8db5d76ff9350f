SELECT timestamp, meter_id, region, voltage, current, power_consumption, power_factor, outage_flag, temperature, humidity, rainfall, weather_condition, wind_speed, population_density, urbanization_level, average_income, economic_activity, household_size, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id, timestamp ORDER BY received_at DESC, timestamp DESC NULLS LAST, meter_id DESC NULLS LAST, region DESC NULLS LAST, voltage DESC NULLS LAST, current DESC NULLS LAST, power_consumption DESC NULLS LAST, power_factor DESC NULLS LAST, outage_flag DESC NULLS LAST, temperature DESC NULLS LAST, humidity DESC NULLS LAST, rainfall DESC NULLS LAST, weather_condition DESC NULLS LAST, wind_speed DESC NULLS LAST, population_density DESC NULLS LAST, urbanization_level DESC NULLS LAST, average_income DESC NULLS LAST, economic_activity DESC NULLS LAST, household_size DESC NULLS LAST, received_at DESC NULLS LAST) AS rn
  FROM meter_readings WHERE meter_id IS NOT NULL AND timestamp IS NOT NULL)
WHERE rn = 1
