-- One repaired reading per meter and time: the last received one, in the meter's home region.
WITH spellings AS (
    SELECT region, lower(trim(nfc_normalize(region), E' \t\n\r')) AS form, count(*) AS n
    FROM meter_readings WHERE region IS NOT NULL GROUP BY ALL
), written AS (
    SELECT form, region AS home FROM spellings QUALIFY row_number() OVER (PARTITION BY form ORDER BY n DESC, region) = 1
), usable AS (
    SELECT * REPLACE (upper(trim(meter_id)) AS meter_id) FROM meter_readings
    WHERE meter_id IS NOT NULL AND "timestamp" IS NOT NULL AND power_consumption IS NOT NULL AND NOT isnan(power_consumption)
), forms AS (
    SELECT meter_id, form, count(*) AS n FROM usable JOIN spellings USING (region) GROUP BY ALL
), homes AS (
    SELECT meter_id, form FROM forms QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY n DESC, form) = 1
), last AS (
    SELECT * FROM usable
    -- Rows that still tie are told apart by their other values.
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, "timestamp"
        ORDER BY received_at DESC, power_consumption DESC, region DESC NULLS LAST, voltage DESC NULLS LAST, "current" DESC NULLS LAST,
                 power_factor DESC NULLS LAST, outage_flag DESC NULLS LAST, temperature DESC NULLS LAST, humidity DESC NULLS LAST,
                 rainfall DESC NULLS LAST, weather_condition DESC NULLS LAST, wind_speed DESC NULLS LAST,
                 population_density DESC NULLS LAST, urbanization_level DESC NULLS LAST, average_income DESC NULLS LAST,
                 economic_activity DESC NULLS LAST, household_size DESC NULLS LAST
    ) = 1
)
SELECT "timestamp", meter_id, home AS region,
       CASE WHEN NOT isnan(voltage) THEN greatest(180, least(240, voltage)) END AS voltage,
       "current", power_consumption,
       CASE WHEN NOT isnan(power_factor) THEN greatest(0, least(1, power_factor)) END AS power_factor,
       outage_flag, temperature, humidity, rainfall, weather_condition, wind_speed, population_density,
       urbanization_level, average_income, economic_activity, household_size, received_at
FROM last LEFT JOIN homes USING (meter_id) LEFT JOIN written USING (form)
