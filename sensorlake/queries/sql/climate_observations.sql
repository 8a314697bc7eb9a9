-- Outdoor particle facts with the mean outdoor humidity (h) and temperature (t) of their location and hour.
SELECT location_id, time_id, sensor_id, sensor_type, p_1, ln(1 + p_1) AS y, h, t
FROM fact_concentration
JOIN dim_sensor USING (sensor_id)
LEFT JOIN (
    SELECT location_id, time_id, avg(humidity) AS h, avg(temperature) AS t
    FROM fact_temperature JOIN dim_sensor USING (sensor_id) WHERE NOT is_indoor GROUP BY ALL
) USING (location_id, time_id)
WHERE NOT is_indoor AND p_1 IS NOT NULL
