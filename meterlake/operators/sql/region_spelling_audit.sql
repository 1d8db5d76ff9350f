WITH s AS (
  SELECT region, lower(trim(nfc_normalize(region))) AS normalized, CAST(count(*) AS BIGINT) AS readings
  FROM meter_readings WHERE region IS NOT NULL GROUP BY region)
SELECT region, normalized, readings, CAST(count(*) OVER (PARTITION BY normalized) AS BIGINT) AS variants
FROM s
