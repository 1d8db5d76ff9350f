SELECT inspection_id, meter_id, inspected_at, inspector_code,
  replace(lower(trim(verdict)), ' ', '_') AS verdict, estimated_loss_kwh, notes
FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id, inspected_at ORDER BY inspection_id) AS rn
  FROM meter_inspections)
WHERE rn = 1
