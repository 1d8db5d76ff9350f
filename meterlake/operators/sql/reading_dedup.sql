SELECT timestamp, meter_id, region, voltage, current, power_consumption, power_factor, outage_flag, temperature, humidity, rainfall, weather_condition, wind_speed, population_density, urbanization_level, average_income, economic_activity, household_size, received_at, CAST(count(*) AS BIGINT) AS copies
FROM meter_readings GROUP BY ALL
