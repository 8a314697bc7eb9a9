-- uses: clean_rows
SELECT location_id, time_id, sensor_id, count(*) AS reading_count,
    avg(COLUMNS(['temperature', 'humidity', 'pressure', 'p_1', 'p_2']))
FROM clean_rows GROUP BY ALL
