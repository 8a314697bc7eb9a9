-- uses: timely_rows
SELECT country, state, city, date_trunc('hour', ts) - to_hours(back) AS window_start, count(*) AS reading_count,
    avg(p_1) AS mean_p_1, max(p_1) AS max_p_1
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM timely_rows) JOIN dim_sensor USING (sensor_id)
JOIN dim_location USING (location_id)
WHERE p_1 IS NOT NULL AND NOT is_indoor AND city <> ''
GROUP BY ALL
