-- uses: transform_measurements, sensors_after_load, locations_after_load
-- The hourly means of the sensor files, routed to the fact tables and marked if they are orphans.
SELECT fact_table, location_id, time_id, sensor_id, temperature, humidity, pressure, p_1, p_2, file_name,
    sensor_id NOT IN (SELECT sensor_id FROM sensors_after_load)
        OR location_id NOT IN (SELECT location_id FROM locations_after_load) AS is_orphan
FROM (
    SELECT 'concentration' AS fact_table, * EXCLUDE (temperature, humidity, pressure)
    FROM transform_measurements WHERE coalesce(p_1, p_2) IS NOT NULL
    UNION ALL BY NAME
    SELECT 'temperature' AS fact_table, * EXCLUDE (p_1, p_2)
    FROM transform_measurements WHERE coalesce(temperature, humidity, pressure) IS NOT NULL
)
