WITH per_meter AS (
  SELECT CAST(timestamp AS DATE) AS date, meter_id, count(*) AS n
  FROM meter_readings WHERE meter_id IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY 1, 2),
ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY date) AS readings, count(*) OVER (PARTITION BY date) AS meters,
    row_number() OVER (PARTITION BY date ORDER BY n DESC, meter_id ASC) AS rk
  FROM per_meter)
SELECT date, CAST(readings AS BIGINT) AS readings, CAST(meters AS BIGINT) AS meters,
  meter_id AS top_meter, CAST(n AS BIGINT) AS top_meter_readings, n / readings AS top_meter_share
FROM ranked WHERE rk = 1
