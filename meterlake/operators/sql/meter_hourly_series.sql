-- Hourly consumption per meter from the last received reading of each time; gaps of up to 24 hours lie on a straight line.
WITH usable AS (
    SELECT upper(trim(meter_id)) AS meter_id, "timestamp" AS read_at, power_consumption AS kwh, received_at
    FROM meter_readings
    WHERE meter_id IS NOT NULL AND "timestamp" IS NOT NULL AND power_consumption IS NOT NULL AND NOT isnan(power_consumption)
), last AS (
    SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY meter_id, read_at ORDER BY received_at DESC, kwh DESC) = 1
), hours AS (
    SELECT meter_id, date_trunc('hour', read_at) AS hour_start, sum(kwh) AS kwh, count(*) AS readings
    FROM last WHERE kwh >= 0 GROUP BY ALL
), pairs AS (
    SELECT *, lead(hour_start) OVER w AS next_hour, lead(kwh) OVER w AS next_kwh
    FROM hours WINDOW w AS (PARTITION BY meter_id ORDER BY hour_start)
), gaps AS (
    SELECT *, date_diff('hour', hour_start, next_hour) AS distance FROM pairs
)
SELECT meter_id, CAST(hour_start AS TIMESTAMP) AS hour_start, kwh, readings FROM gaps
UNION ALL
SELECT meter_id, CAST(hour_start + to_hours(CAST(i AS BIGINT)) AS TIMESTAMP), kwh + (next_kwh - kwh) * i / distance, 0
FROM gaps, LATERAL (SELECT unnest(range(1, distance)) AS i) WHERE distance BETWEEN 2 AND 25
