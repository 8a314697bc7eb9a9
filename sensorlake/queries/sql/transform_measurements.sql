-- uses: kept_rows
SELECT file_name, location_id, time_id, sensor_id, avg(COLUMNS(['temperature', 'humidity', 'pressure', 'p_1', 'p_2']))
FROM kept_rows
WHERE coalesce(temperature, humidity, pressure, p_1, p_2) IS NOT NULL
GROUP BY ALL
