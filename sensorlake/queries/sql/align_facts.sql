SELECT location_id, time_id, dust.sensor_id AS particle_sensor_id, air.sensor_id AS climate_sensor_id, ts,
    temperature, humidity, pressure, p_1, p_2
FROM fact_concentration AS dust FULL JOIN fact_temperature AS air USING (location_id, time_id)
JOIN dim_time USING (time_id)
