-- uses: zone_cells
-- One typed row per data row of the transformed files.
SELECT object_key, folder, line_no, is_complete,
    max(as_integer) FILTER (name = 'sensor_id') AS sensor_id,
    max(as_integer) FILTER (name = 'location_id') AS location_id,
    max(as_integer) FILTER (name = 'time_id') AS time_id,
    coalesce(max(written) FILTER (name = 'sensor_type'), '') AS sensor_type,
    coalesce(lower(max(written) FILTER (name = 'is_indoor')) = 'true', false) AS is_indoor,
    max(as_number) FILTER (name = 'latitude') AS latitude,
    max(as_number) FILTER (name = 'longitude') AS longitude,
    coalesce(max(written) FILTER (name = 'city'), '') AS city,
    coalesce(max(written) FILTER (name = 'country'), '') AS country,
    coalesce(max(written) FILTER (name = 'state'), '') AS state,
    max(written) FILTER (name = 'zipcode' AND written NOT IN ('', 'None')) AS zipcode,
    max(written) FILTER (name = 'country_code' AND written NOT IN ('', 'None')) AS country_code,
    max(written) FILTER (name = 'timezone' AND written NOT IN ('', 'None')) AS timezone,
    max(as_time) FILTER (name = 'timestamp') AS ts,
    TRY_CAST(max(as_integer) FILTER (name = 'year') AS SMALLINT) AS cal_year,
    TRY_CAST(max(as_integer) FILTER (name = 'month') AS SMALLINT) AS cal_month,
    TRY_CAST(max(as_integer) FILTER (name = 'day_of_week') AS SMALLINT) AS day_of_week,
    max(as_number) FILTER (name = 'temperature' AND folder = 'temperature') AS temperature,
    max(as_number) FILTER (name = 'humidity' AND folder = 'temperature') AS humidity,
    max(as_number) FILTER (name = 'pressure' AND folder = 'temperature') AS pressure,
    max(as_number) FILTER (name = 'P1' AND folder = 'concentration') AS p_1,
    max(as_number) FILTER (name = 'P2' AND folder = 'concentration') AS p_2
FROM zone_cells
GROUP BY object_key, folder, line_no, is_complete
