SELECT meter_id, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
  CAST(count(*) AS BIGINT) AS readings,
  CAST(count(DISTINCT region) AS BIGINT) AS regions_seen,
  sum(CASE WHEN power_consumption > 0 AND NOT isnan(power_consumption) THEN power_consumption END) AS total_kwh
FROM meter_readings WHERE meter_id IS NOT NULL GROUP BY meter_id
