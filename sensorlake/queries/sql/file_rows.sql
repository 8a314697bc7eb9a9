-- uses: file_lines
-- The typed data rows of the sensor files that have the required header.
WITH split AS (
    SELECT object_key, file_name, names, generate_subscripts(data_lines, 1) AS line_no,
        string_split(unnest(data_lines), ';') AS fields
    FROM file_lines WHERE len(missing) = 0
), texts AS (
    SELECT object_key, file_name, names, line_no,
        coalesce(fields[list_position(names, 'sensor_type')], '') AS sensor_type,
        fields[list_position(names, 'sensor_id')] AS sensor_id,
        fields[list_position(names, 'location')] AS location_id,
        fields[list_position(names, 'lat')] AS lat,
        fields[list_position(names, 'lon')] AS lon,
        fields[list_position(names, 'temperature')] AS temperature,
        fields[list_position(names, 'humidity')] AS humidity,
        fields[list_position(names, 'pressure')] AS pressure,
        fields[list_position(names, 'P1')] AS p_1,
        fields[list_position(names, 'P2')] AS p_2,
        regexp_extract(
            fields[list_position(names, 'timestamp')],
            '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):(\d\d))?$',
            ['clock', 'sign', 'hours', 'minutes']
        ) AS written
    FROM split
), typed AS (
    SELECT object_key, file_name, names, line_no, sensor_type,
        TRY_CAST(regexp_extract(COLUMNS(['sensor_id', 'location_id']), '^ *([+-]?\d{1,18}) *$', 1) AS BIGINT),
        TRY_CAST(regexp_extract(
            COLUMNS(['lat', 'lon', 'temperature', 'humidity', 'pressure', 'p_1', 'p_2']),
            '^ *([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?) *$', 1
        ) AS DOUBLE),
        TRY_CAST(written.clock AS TIMESTAMP) - to_minutes(coalesce(
            TRY_CAST(written.sign || written.hours AS BIGINT) * 60
                + TRY_CAST(written.sign || written.minutes AS BIGINT), 0
        )) AS ts
    FROM texts
)
SELECT object_key, file_name, names, line_no, sensor_type, sensor_id, location_id, ts,
    nullif(nullif(COLUMNS(['lat', 'lon', 'temperature', 'humidity', 'pressure', 'p_1', 'p_2']), 'inf'::DOUBLE),
        '-inf'::DOUBLE)
FROM typed
