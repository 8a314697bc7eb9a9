-- uses: clean_rows
SELECT file_name, line_no, sensor_id, location_id, ts, temperature, humidity, pressure, p_1, p_2 FROM clean_rows
