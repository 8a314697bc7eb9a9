-- uses: zone_rows, all_dimensions
WITH offered AS (
    SELECT object_key, line_no, 'sensor' AS dimension, sensor_id AS id, sensor_type, is_indoor
    FROM zone_rows WHERE is_complete AND folder = 'sensors'
    UNION ALL BY NAME
    SELECT object_key, line_no, 'location' AS dimension, location_id AS id, latitude, longitude, city, country, state,
        zipcode, country_code, timezone
    FROM zone_rows WHERE is_complete AND folder = 'locations' AND latitude IS NOT NULL AND longitude IS NOT NULL
    UNION ALL BY NAME
    SELECT object_key, line_no, 'time' AS dimension, time_id AS id, ts, cal_year, cal_month, day_of_week,
        day_of_week IN (5, 6) AS isweekend
    FROM zone_rows
    WHERE is_complete AND folder = 'time' AND COLUMNS(['ts', 'cal_year', 'cal_month', 'day_of_week']) IS NOT NULL
)
SELECT *, false AS is_new FROM all_dimensions
UNION ALL BY NAME
SELECT * EXCLUDE (object_key, line_no), true AS is_new
FROM offered ANTI JOIN all_dimensions USING (dimension, id)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dimension, id ORDER BY object_key, line_no) = 1
