-- uses: all_facts
SELECT * FROM all_facts JOIN dim_sensor USING (sensor_id) JOIN dim_location USING (location_id)
JOIN dim_time USING (time_id)
