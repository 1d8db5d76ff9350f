-- The best split of each meter's daily levels: every split is tried and its squared distances summed.
WITH days AS (
    SELECT meter_id, "timestamp"::DATE AS date, ln(sum(power_consumption) / count(*)) AS level
    FROM meter_readings
    WHERE meter_id IS NOT NULL AND "timestamp" IS NOT NULL AND region IS NOT NULL AND power_consumption > 0 AND NOT isnan(power_consumption)
    GROUP BY ALL HAVING isfinite(level)
), splits AS (
    SELECT s.meter_id, s.date AS shift_date,
           avg(d.level) FILTER (d.date < s.date) AS before, avg(d.level) FILTER (d.date >= s.date) AS after,
           var_pop(d.level) FILTER (d.date < s.date) * count(*) FILTER (d.date < s.date)
             + var_pop(d.level) FILTER (d.date >= s.date) * count(*) FILTER (d.date >= s.date) AS rest,
           var_pop(d.level) * count(*) AS total
    FROM days s JOIN days d USING (meter_id)
    GROUP BY ALL
    HAVING count(*) FILTER (d.date < s.date) >= 7 AND count(*) FILTER (d.date >= s.date) >= 7 AND max(d.level) - min(d.level) > 1e-9
), best AS (
    SELECT *, min(rest) OVER (PARTITION BY meter_id) AS least FROM splits
)
SELECT meter_id, shift_date, exp(before) AS before_kwh, exp(after) AS after_kwh, 1 - rest / total AS explained
FROM best WHERE rest <= least + 1e-9 * total
QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY shift_date) = 1
