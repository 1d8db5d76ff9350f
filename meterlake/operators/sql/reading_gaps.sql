WITH points AS (
  SELECT DISTINCT meter_id, timestamp FROM meter_readings
  WHERE meter_id IS NOT NULL AND timestamp IS NOT NULL),
pairs AS (
  SELECT meter_id, lag(timestamp) OVER (PARTITION BY meter_id ORDER BY timestamp) AS gap_start, timestamp AS gap_end
  FROM points)
SELECT meter_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM pairs WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 > 2
