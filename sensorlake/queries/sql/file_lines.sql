-- uses: waiting_files AS sensor_files
-- Each sensor file's header, the required names that it lacks, and its data lines.
SELECT object_key, file_name, lines[1] AS header, string_split(lines[1], ';') AS names,
    [name FOR name IN ['sensor_id', 'sensor_type', 'location', 'lat', 'lon', 'timestamp']
        IF NOT list_contains(string_split(lines[1], ';'), name)] AS missing,
    [line FOR line IN lines[2:] IF line <> ''] AS data_lines
FROM (SELECT *, [regexp_replace(line, '\r$', '') FOR line IN string_split(csv_text, chr(10))] AS lines
    FROM sensor_files)
