-- Every raw reading with numeric measures and its first fault, if any.
WITH parsed AS (
    SELECT file_name, line_no, sensor_id, sensor_type, location_id, lat, lon, ts, staged_at,
        [temperature, humidity, pressure, p1, p2] AS texts,
        [
            TRY_CAST(regexp_extract(written, '^ *([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?) *$', 1) AS DOUBLE)
            FOR written IN [temperature, humidity, pressure, p1, p2]
        ] AS numbers
    FROM raw_readings
), faults AS (
    SELECT *,
        list_position([sensor_id IS NULL, location_id IS NULL, ts IS NULL], true) AS absent,
        list_position([texts[i] IS NOT NULL AND NOT coalesce(isfinite(numbers[i]), false) FOR i IN range(1, 6)], true)
            AS junk,
        list_position([
            numbers[i] NOT BETWEEN [-60, 0, 80000, 0, 0][i] AND [60, 100, 120000, 1000, 1000][i] FOR i IN range(1, 6)
        ], true) AS implausible
    FROM parsed
)
SELECT file_name, line_no, sensor_id, sensor_type, location_id, lat, lon, ts, staged_at,
    date_diff('hour', TIMESTAMP '2015-01-01', date_trunc('hour', ts)) AS time_id,
    numbers[1] AS temperature, numbers[2] AS humidity, numbers[3] AS pressure, numbers[4] AS p_1, numbers[5] AS p_2,
    CASE WHEN absent > 0 THEN 'missing_key' WHEN junk > 0 THEN 'not_a_number'
        WHEN implausible > 0 THEN 'out_of_range' END AS reason,
    coalesce(
        ['sensor_id', 'location_id', 'ts'][absent],
        ['temperature', 'humidity', 'pressure', 'p1', 'p2'][coalesce(junk, implausible)]
    ) AS bad_column,
    CASE WHEN absent IS NULL THEN texts[coalesce(junk, implausible)] END AS bad_value
FROM faults
