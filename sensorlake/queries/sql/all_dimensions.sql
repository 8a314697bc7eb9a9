-- The three stored dimensions in one shape.
SELECT 'sensor' AS dimension, sensor_id AS id, * EXCLUDE (sensor_id) FROM dim_sensor
UNION ALL BY NAME SELECT 'location' AS dimension, location_id AS id, * EXCLUDE (location_id) FROM dim_location
UNION ALL BY NAME SELECT 'time' AS dimension, time_id AS id, * EXCLUDE (time_id) FROM dim_time
