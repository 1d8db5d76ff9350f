-- Mean consumption of inspected meters in the 90 days before and after each visit.
WITH visits AS (
    SELECT inspection_id, meter_id, inspected_at, replace(lower(trim(verdict)), ' ', '_') AS verdict
    FROM meter_inspections
    QUALIFY row_number() OVER (PARTITION BY meter_id, inspected_at ORDER BY inspection_id) = 1
), clean AS (
    SELECT meter_id, "timestamp" AS at, power_consumption AS kwh FROM meter_readings
    WHERE "timestamp" IS NOT NULL AND region IS NOT NULL AND power_consumption > 0 AND NOT isnan(power_consumption)
), counted AS (
    SELECT v.*,
           count(c.at) FILTER (c.at < v.inspected_at) AS before_readings, avg(c.kwh) FILTER (c.at < v.inspected_at) AS before_avg_kwh,
           count(c.at) FILTER (c.at >= v.inspected_at) AS after_readings, avg(c.kwh) FILTER (c.at >= v.inspected_at) AS after_avg_kwh
    FROM visits v LEFT JOIN clean c
      ON c.meter_id = v.meter_id AND c.at >= v.inspected_at - INTERVAL 90 DAY AND c.at < v.inspected_at + INTERVAL 90 DAY
    GROUP BY ALL
)
SELECT *, after_avg_kwh / before_avg_kwh AS kwh_ratio FROM counted
