-- uses: clean_rows
SELECT sensor_id, measure, latest_value, ts, location_id, lat, lon
FROM clean_rows UNPIVOT (latest_value FOR measure IN (temperature, humidity, pressure, p_1, p_2))
WHERE ts <= staged_at
QUALIFY row_number() OVER (PARTITION BY sensor_id, measure
    ORDER BY ts DESC, staged_at DESC, file_name DESC, line_no DESC) = 1
