-- uses: added_facts, sensors_after_load, locations_after_load
-- The facts that a load inserts, with columns of their dimensions.
SELECT added_facts.* EXCLUDE (file_name), TIMESTAMP '2015-01-01' + to_hours(time_id) AS ts,
    sensor_type, is_indoor, city, country, timezone
FROM added_facts JOIN sensors_after_load USING (sensor_id) JOIN locations_after_load USING (location_id)
