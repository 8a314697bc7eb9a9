-- uses: file_lines, file_rows
-- Whether each sensor file is accepted, and its first record if so.
WITH judged AS (
    SELECT files.object_key, files.file_name, coalesce(array_to_string(missing, ','), '') AS missing_columns,
        CASE
            WHEN len(missing) > 0 THEN 'missing_columns'
            WHEN len(data_lines) = 0 THEN 'no_data'
            WHEN sensor_id IS NULL OR location_id IS NULL OR lat IS NULL OR lon IS NULL THEN 'bad_first_row'
            ELSE 'accepted'
        END AS status,
        sensor_id, sensor_type, location_id, lat, lon
    FROM file_lines AS files LEFT JOIN (SELECT * FROM file_rows WHERE line_no = 1) USING (object_key)
)
SELECT object_key, file_name, status, missing_columns,
    CASE WHEN status = 'accepted' THEN COLUMNS(['sensor_id', 'sensor_type', 'location_id', 'lat', 'lon']) END
FROM judged
