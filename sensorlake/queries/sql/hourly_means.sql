-- uses: clean_rows
WITH means AS (
    SELECT file_name, location_id, time_id, sensor_id, count(*) AS reading_count,
        avg(COLUMNS(['temperature', 'humidity', 'pressure', 'p_1', 'p_2']))
    FROM clean_rows GROUP BY ALL
)
SELECT 'temperature' AS fact_table, * EXCLUDE (p_1, p_2) FROM means
WHERE coalesce(temperature, humidity, pressure) IS NOT NULL
UNION ALL BY NAME
SELECT 'concentration' AS fact_table, * EXCLUDE (temperature, humidity, pressure) FROM means
WHERE coalesce(p_1, p_2) IS NOT NULL
