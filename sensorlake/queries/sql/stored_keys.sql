-- uses: all_facts
-- The sensor, location and fact keys that the warehouse holds before a load.
SELECT 'sensor' AS kind, sensor_id FROM dim_sensor
UNION ALL BY NAME SELECT 'location' AS kind, location_id FROM dim_location
UNION ALL BY NAME SELECT fact_table AS kind, location_id, time_id, sensor_id FROM all_facts
