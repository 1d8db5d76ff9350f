-- Each meter's mean reading beside the median of the meters of its region, urbanisation level and economic activity.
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
), conformed AS (
    SELECT last.* REPLACE (home AS region) FROM last LEFT JOIN homes USING (meter_id) LEFT JOIN written USING (form) WHERE power_consumption > 0
), levels AS (
    SELECT meter_id, urbanization_level FROM conformed WHERE urbanization_level IS NOT NULL GROUP BY meter_id, urbanization_level
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY count(*) DESC, urbanization_level) = 1
), activities AS (
    SELECT meter_id, economic_activity FROM conformed WHERE economic_activity IS NOT NULL GROUP BY meter_id, economic_activity
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY count(*) DESC, economic_activity) = 1
), meters AS (
    SELECT meter_id, region, levels.urbanization_level, activities.economic_activity, round(avg(power_consumption), 6) AS avg_kwh
    FROM conformed LEFT JOIN levels USING (meter_id) LEFT JOIN activities USING (meter_id) GROUP BY ALL
), compared AS (
    SELECT *, count(*) OVER peers AS peers, median(avg_kwh) OVER peers AS peer_median_kwh,
           rank() OVER (PARTITION BY region, urbanization_level, economic_activity ORDER BY avg_kwh) - 1 AS lower
    FROM meters WINDOW peers AS (PARTITION BY region, urbanization_level, economic_activity)
)
SELECT * EXCLUDE (lower), CASE WHEN peer_median_kwh <> 0 THEN avg_kwh / peer_median_kwh END AS kwh_ratio, lower / peers AS lower_share
FROM compared
