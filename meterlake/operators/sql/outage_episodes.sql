WITH points AS (
  SELECT meter_id, timestamp, bool_or(coalesce(outage_flag, false)) AS flag
  FROM meter_readings WHERE meter_id IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY meter_id, timestamp),
numbered AS (
  SELECT *,
    row_number() OVER (PARTITION BY meter_id ORDER BY timestamp)
      - row_number() OVER (PARTITION BY meter_id, flag ORDER BY timestamp) AS grp
  FROM points)
SELECT meter_id, min(timestamp) AS episode_start, max(timestamp) AS episode_end, CAST(count(*) AS BIGINT) AS points
FROM numbered WHERE flag GROUP BY meter_id, grp
