WITH points AS (
  SELECT meter_id, timestamp, bool_or(coalesce(outage_flag, false)) AS flag
  FROM meter_readings WHERE meter_id IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY meter_id, timestamp),
numbered AS (
  SELECT *,
    row_number() OVER (PARTITION BY meter_id ORDER BY timestamp)
      - row_number() OVER (PARTITION BY meter_id, flag ORDER BY timestamp) AS grp
  FROM points),
episodes AS (
  SELECT meter_id, min(timestamp) AS episode_start, max(timestamp) AS episode_end, CAST(count(*) AS BIGINT) AS points
  FROM numbered WHERE flag GROUP BY meter_id, grp),
regions AS (
  SELECT meter_id, timestamp, min(region) AS region FROM meter_readings GROUP BY ALL),
lengths AS (
  SELECT r.region, strftime(episode_start, '%Y-%m') AS month, points,
    date_diff('microsecond', episode_start, episode_end) / 3.6e9 AS hours
  FROM episodes e JOIN regions r ON r.meter_id = e.meter_id AND r.timestamp = e.episode_start)
SELECT region, month, CAST(count(*) AS BIGINT) AS episodes, CAST(sum(points) AS BIGINT) AS total_points,
  sum(hours) AS total_hours, avg(hours) AS avg_hours, max(hours) AS max_hours
FROM lengths GROUP BY ALL
