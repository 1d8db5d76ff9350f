WITH kept AS (
  SELECT region, strftime(timestamp, '%Y-%m') AS month, power_consumption, outage_flag,
    CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
    CASE WHEN isnan(rainfall) THEN NULL ELSE rainfall END AS rainfall
  FROM meter_readings
  WHERE timestamp IS NOT NULL AND region IS NOT NULL
    AND power_consumption IS NOT NULL AND NOT isnan(power_consumption))
SELECT region, month,
  sum(power_consumption) AS total_kwh,
  avg(power_consumption) AS avg_kwh,
  avg(temperature) AS avg_temp,
  coalesce(sum(rainfall), 0.0) AS total_rain,
  CAST(count_if(coalesce(outage_flag, false)) AS BIGINT) AS total_outages
FROM kept GROUP BY region, month
