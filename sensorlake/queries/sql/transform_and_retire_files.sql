-- uses: file_lines, file_verdicts, kept_rows, transform_measurements
SELECT object_key,
    if(status = 'accepted', 'processed', 'quarantined') AS outcome,
    if(status = 'accepted', 'files/processed/' || file_name, NULL) AS new_key,
    len(data_lines) AS data_rows,
    coalesce(kept, 0) AS kept_rows,
    coalesce(particles, 0) AS concentration_rows,
    coalesce(climate, 0) AS temperature_rows
FROM file_lines
JOIN file_verdicts USING (object_key, file_name)
LEFT JOIN (SELECT file_name, count(*) AS kept FROM kept_rows GROUP BY ALL) USING (file_name)
LEFT JOIN (
    SELECT file_name, count(coalesce(p_1, p_2)) AS particles,
        count(coalesce(temperature, humidity, pressure)) AS climate
    FROM transform_measurements GROUP BY ALL
) USING (file_name)
