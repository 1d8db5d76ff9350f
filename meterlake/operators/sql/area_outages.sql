-- Runs of hours in which two or more meters of a region, and a tenth of those reporting, are out.
WITH reporting AS (
    SELECT lower(trim(nfc_normalize(region), E' \t\n\r')) AS region, date_trunc('hour', "timestamp") AS hour,
           upper(trim(meter_id, E' \t\n\r')) AS meter, bool_or(coalesce(outage_flag, false)) AS is_out
    FROM meter_readings WHERE meter_id IS NOT NULL AND "timestamp" IS NOT NULL AND region IS NOT NULL GROUP BY ALL
), hit AS (
    SELECT region, hour, count(*) FILTER (is_out) / count(*) AS share
    FROM reporting GROUP BY ALL HAVING count(*) FILTER (is_out) >= 2 AND share >= 0.1
), runs AS (
    -- Successive hours less their place in the order give the same hour.
    SELECT *, hour - row_number() OVER (PARTITION BY region ORDER BY hour) * INTERVAL 1 HOUR AS run FROM hit
)
SELECT region, min(hour)::TIMESTAMP AS outage_start, (max(hour) + INTERVAL 1 HOUR)::TIMESTAMP AS outage_end,
       count(DISTINCT meter) AS meters_out, max(share) AS peak_share
FROM runs JOIN reporting USING (region, hour) WHERE is_out GROUP BY region, run
