-- uses: transform_sensors, stored_keys
-- The sensor dimension once the sensor files are loaded.
SELECT * FROM dim_sensor WHERE sensor_id IN (SELECT sensor_id FROM stored_keys WHERE kind = 'sensor')
UNION ALL BY NAME SELECT * FROM transform_sensors
