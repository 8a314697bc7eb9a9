-- uses: extract_links, all_facts
WITH names AS (
    SELECT 'offered' AS source, href AS name FROM extract_links
    UNION ALL
    SELECT 'staged', string_split(object_key, '/')[-1] FROM staged_files WHERE starts_with(object_key, 'files/new/')
), sightings AS (
    SELECT source, TRY_CAST(name[:10] AS DATE) AS day,
        TRY_CAST(regexp_extract(name, '_sensor_([0-9]+)', 1) AS BIGINT) AS sensor_id
    FROM names
    WHERE regexp_full_match(name, '[0-9]{4}-[0-9]{2}-[0-9]{2}_[A-Za-z0-9]+_sensor_[0-9]{1,18}(_indoor)?\.csv(\.gz)?')
    UNION ALL
    SELECT 'stored', CAST(ts AS DATE), sensor_id FROM all_facts JOIN dim_time USING (time_id)
), sensor_days AS (
    SELECT day, sensor_id, bool_or(source = 'offered') AS is_offered, bool_or(source = 'staged') AS is_staged,
        bool_or(source = 'stored') AS is_stored
    FROM sightings WHERE day IS NOT NULL GROUP BY ALL
)
SELECT day,
    count(*) FILTER (is_offered) AS listed,
    count(*) FILTER (is_offered AND is_stored) AS loaded,
    count(*) FILTER (is_offered AND NOT is_stored AND is_staged) AS waiting,
    count(*) FILTER (is_offered AND NOT is_stored AND NOT is_staged) AS missing,
    count(*) FILTER (NOT is_offered) AS unlisted
FROM sensor_days WHERE is_offered OR is_stored GROUP BY ALL
