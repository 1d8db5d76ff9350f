SELECT timestamp, meter_id, region, voltage, current, power_consumption, power_factor, outage_flag, temperature, humidity, rainfall, weather_condition, wind_speed, population_density, urbanization_level, average_income, economic_activity, household_size, received_at,
  CASE WHEN timestamp IS NULL THEN 'null_timestamp'
       WHEN region IS NULL THEN 'null_region'
       WHEN power_consumption IS NULL OR isnan(power_consumption) THEN 'null_consumption'
       ELSE 'nonpositive_consumption' END AS reject_reason
FROM meter_readings
WHERE NOT coalesce(timestamp IS NOT NULL AND region IS NOT NULL
                   AND power_consumption > 0 AND NOT isnan(power_consumption), false)
