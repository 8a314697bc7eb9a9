SELECT country, state, city, CAST(ts AS DATE) AS day, count(DISTINCT sensor_id) AS sensor_count,
    min(temperature) AS min_temperature, avg(temperature) AS mean_temperature, max(temperature) AS max_temperature,
    avg(humidity) AS mean_humidity, avg(pressure) AS mean_pressure,
    count(DISTINCT time_id) FILTER (temperature < 0) AS frost_hours
FROM fact_temperature JOIN dim_sensor USING (sensor_id) JOIN dim_location USING (location_id)
JOIN dim_time USING (time_id)
WHERE NOT is_indoor AND city <> '' AND country <> ''
GROUP BY ALL
