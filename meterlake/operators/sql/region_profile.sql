WITH clean AS (
  SELECT region, power_consumption, outage_flag, urbanization_level,
    CASE WHEN isnan(population_density) THEN NULL ELSE population_density END AS population_density,
    CASE WHEN isnan(average_income) THEN NULL ELSE average_income END AS average_income,
    CASE WHEN isnan(household_size) THEN NULL ELSE household_size END AS household_size
  FROM meter_readings
  WHERE timestamp IS NOT NULL AND region IS NOT NULL
    AND power_consumption > 0 AND NOT isnan(power_consumption)
)
SELECT region,
  avg(power_consumption) AS mean_kwh,
  stddev_samp(power_consumption) AS std_kwh,
  max(power_consumption) AS peak_kwh,
  count_if(coalesce(outage_flag, false)) / count(*) AS outage_rate,
  avg(population_density) AS mean_population_density,
  avg(average_income) AS mean_average_income,
  avg(household_size) AS mean_household_size,
  CASE WHEN count(urbanization_level) = 0 THEN NULL
       ELSE count_if(urbanization_level = 'urban') / count(urbanization_level) END AS urban_share,
  CAST(count(*) AS BIGINT) AS readings
FROM clean GROUP BY region
