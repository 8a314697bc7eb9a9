SELECT own.location_id, own.sensor_id, ts, count(*) AS hour_count, avg(past.p_1) AS mean_p_1, avg(past.p_2) AS mean_p_2
FROM fact_concentration AS own
JOIN dim_time USING (time_id)
JOIN fact_concentration AS past ON past.location_id = own.location_id AND past.sensor_id = own.sensor_id
    AND past.time_id BETWEEN own.time_id - 23 AND own.time_id
GROUP BY ALL
