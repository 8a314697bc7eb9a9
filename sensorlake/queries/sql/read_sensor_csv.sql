-- uses: all_files AS sensor_files, file_rows
SELECT object_key, line_no, sensor_id, sensor_type, location_id, lat, lon, ts, temperature, humidity, pressure, p_1,
    p_2,
    coalesce(array_to_string(
        [name FOR name IN ['temperature', 'humidity', 'pressure', 'P1', 'P2'] IF list_contains(names, name)], ','
    ), '') AS header_measures
FROM file_rows
