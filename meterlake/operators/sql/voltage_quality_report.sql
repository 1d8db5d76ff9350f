WITH clean AS (
  SELECT region, strftime(timestamp, '%Y-%m') AS month,
    CASE WHEN isnan(voltage) THEN NULL ELSE voltage END AS v,
    CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END AS pf
  FROM meter_readings
  WHERE timestamp IS NOT NULL AND region IS NOT NULL
    AND power_consumption > 0 AND NOT isnan(power_consumption)
)
SELECT region, month,
  CAST(count(*) AS BIGINT) AS readings,
  CAST(count(v) AS BIGINT) AS voltage_readings,
  avg(v) AS mean_voltage,
  CASE WHEN count(v) > 0 THEN count_if(v < 180) / count(v) END AS under_voltage_share,
  CASE WHEN count(v) > 0 THEN count_if(v > 240) / count(v) END AS over_voltage_share,
  avg(pf) AS mean_power_factor,
  CASE WHEN count(pf) > 0 THEN count_if(pf < 0.85) / count(pf) END AS low_power_factor_share,
  CASE WHEN count(pf) > 0 THEN count_if(pf < 0 OR pf > 1) / count(pf) END AS invalid_power_factor_share
FROM clean GROUP BY region, month
