WITH forms AS (
  SELECT meter_id, lower(trim(nfc_normalize(region))) AS normalized, CAST(count(*) AS BIGINT) AS readings
  FROM meter_readings WHERE meter_id IS NOT NULL AND region IS NOT NULL GROUP BY ALL)
SELECT meter_id, normalized, readings FROM forms
QUALIFY count(*) OVER (PARTITION BY meter_id) > 1
