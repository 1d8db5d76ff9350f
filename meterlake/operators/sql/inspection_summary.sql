WITH clean AS (
  SELECT meter_id, inspected_at, replace(lower(trim(verdict)), ' ', '_') AS verdict,
    CASE WHEN isnan(estimated_loss_kwh) THEN NULL ELSE estimated_loss_kwh END AS estimated_loss_kwh
  FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, inspected_at ORDER BY inspection_id) AS rn
    FROM meter_inspections)
  WHERE rn = 1)
SELECT strftime(inspected_at, '%Y-%m') AS month, coalesce(verdict, 'pending') AS verdict,
  CAST(count(*) AS BIGINT) AS inspections, CAST(count(DISTINCT meter_id) AS BIGINT) AS meters,
  sum(estimated_loss_kwh) AS total_loss_kwh
FROM clean GROUP BY ALL
