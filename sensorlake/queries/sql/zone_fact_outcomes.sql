-- uses: zone_rows, load_dimensions, all_facts
-- Every transformed fact row, with the reason why a load leaves it out, if any.
WITH checked AS (
    SELECT object_key, line_no, fact_table, location_id, time_id, sensor_id, temperature, humidity, pressure, p_1, p_2,
        CASE
            WHEN NOT is_complete OR location_id IS NULL OR time_id IS NULL OR sensor_id IS NULL THEN 'malformed'
            WHEN coalesce(temperature, humidity, pressure, p_1, p_2) IS NULL THEN 'no_measure'
            WHEN sensor_id NOT IN (SELECT id FROM load_dimensions WHERE dimension = 'sensor') THEN 'no_sensor'
            WHEN location_id NOT IN (SELECT id FROM load_dimensions WHERE dimension = 'location') THEN 'no_location'
            WHEN time_id NOT IN (SELECT id FROM load_dimensions WHERE dimension = 'time') THEN 'no_time'
            WHEN is_stored THEN 'stored_key'
        END AS obstacle
    FROM (SELECT folder AS fact_table, * FROM zone_rows WHERE folder IN ('concentration', 'temperature'))
    LEFT JOIN (SELECT fact_table, location_id, time_id, sensor_id, true AS is_stored FROM all_facts)
        USING (fact_table, location_id, time_id, sensor_id)
)
SELECT * EXCLUDE (obstacle), coalesce(obstacle, if(row_number() OVER same_key > 1, 'repeated_key', NULL)) AS reason
FROM checked
WINDOW same_key AS (PARTITION BY obstacle, fact_table, location_id, time_id, sensor_id ORDER BY object_key, line_no)
