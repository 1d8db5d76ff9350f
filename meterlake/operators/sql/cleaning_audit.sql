WITH r AS (
  SELECT *, timestamp IS NOT NULL AND region IS NOT NULL AND power_consumption > 0 AND NOT isnan(power_consumption) AS clean
  FROM meter_readings)
SELECT * FROM (VALUES
  ('rows_in', (SELECT count(*) FROM r)),
  ('null_timestamp', (SELECT count(*) FROM r WHERE timestamp IS NULL)),
  ('null_region', (SELECT count(*) FROM r WHERE region IS NULL)),
  ('null_consumption', (SELECT count(*) FROM r WHERE power_consumption IS NULL OR isnan(power_consumption))),
  ('nonpositive_consumption', (SELECT count(*) FROM r WHERE power_consumption <= 0)),
  ('voltage_below', (SELECT count(*) FROM r WHERE clean AND voltage < 180)),
  ('voltage_above', (SELECT count(*) FROM r WHERE clean AND voltage > 240 AND NOT isnan(voltage))),
  ('power_factor_below', (SELECT count(*) FROM r WHERE clean AND power_factor < 0)),
  ('power_factor_above', (SELECT count(*) FROM r WHERE clean AND power_factor > 1 AND NOT isnan(power_factor))),
  ('rows_out', (SELECT count(*) FROM r WHERE clean))
) AS t("check", row_count)
