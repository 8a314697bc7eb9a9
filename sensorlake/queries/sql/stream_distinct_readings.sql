-- uses: clean_rows
SELECT sensor_id, ts, location_id, file_name, line_no, temperature, humidity, pressure, p_1, p_2
FROM clean_rows
QUALIFY row_number() OVER (PARTITION BY sensor_id, ts ORDER BY staged_at, file_name, line_no) = 1
