-- uses: offered_facts, sensors_after_load
SELECT * EXCLUDE (is_orphan),
    if(sensor_id IN (SELECT sensor_id FROM sensors_after_load), 'no_location', 'no_sensor') AS reason
FROM offered_facts WHERE is_orphan
