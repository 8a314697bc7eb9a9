-- One row per field of the transformed files, read as text, integer, number and time.
WITH lines AS (
    SELECT object_key, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line
    FROM (
        SELECT object_key, lines[:1] || [line FOR line IN lines[2:] IF line <> ''] AS lines
        FROM (SELECT *, [regexp_replace(line, '\r$', '') FOR line IN string_split(csv_text, chr(10))] AS lines
            FROM transformed_files)
    )
), split AS (
    SELECT object_key, line_no, [
        if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM lines
), cells AS (
    SELECT object_key, line_no, len(fields) = len(names) AS is_complete, unnest(list_distinct(names)) AS name, names,
        fields
    FROM split JOIN (SELECT object_key, fields AS names FROM split WHERE line_no = 0) USING (object_key)
    WHERE line_no > 0
)
SELECT object_key, string_split(object_key, '/')[-2] AS folder, line_no, is_complete, name,
    fields[list_position(names, name)] AS written,
    TRY_CAST(regexp_extract(written, '^ *([+-]?\d{1,18}) *$', 1) AS BIGINT) AS as_integer,
    nullif(nullif(
        TRY_CAST(regexp_extract(written, '^ *([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?) *$', 1) AS DOUBLE),
        'inf'::DOUBLE
    ), '-inf'::DOUBLE) AS as_number,
    TRY_CAST(regexp_extract(
        written, '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?$', 1
    ) AS TIMESTAMP) - coalesce(TRY_CAST(regexp_extract(written, '\+?(-?\d\d:\d\d)$', 1) || ':00' AS INTERVAL)
        * CAST(regexp_matches(written, '[+-]\d\d:\d\d$') AS INTEGER), INTERVAL 0 SECOND) AS as_time
FROM cells
