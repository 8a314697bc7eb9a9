-- uses: all_files AS sensor_files, file_lines
SELECT header, is_valid, ignored_columns, count(*) AS file_count, CAST(sum(len(data_lines)) AS BIGINT) AS data_rows,
    min(object_key) AS first_key
FROM (
    SELECT *, len(missing) = 0 AS is_valid,
        coalesce(array_to_string(list_sort(list_distinct([
            name FOR name IN names IF name NOT IN (
                '', 'sensor_id', 'sensor_type', 'location', 'lat', 'lon', 'timestamp',
                'temperature', 'humidity', 'pressure', 'P1', 'P2'
            )
        ])), ';'), '') AS ignored_columns
    FROM file_lines
)
GROUP BY ALL
