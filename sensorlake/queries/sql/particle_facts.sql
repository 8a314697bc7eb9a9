-- The particle facts with all their dimensions.
SELECT *, CAST(ts AS DATE) AS day
FROM fact_concentration JOIN dim_sensor USING (sensor_id) JOIN dim_location USING (location_id)
JOIN dim_time USING (time_id)
