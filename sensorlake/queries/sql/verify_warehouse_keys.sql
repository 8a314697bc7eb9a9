-- uses: all_facts
SELECT 'dim_sensor' AS table_name, count(*) AS row_count, count(*) - count(DISTINCT sensor_id) AS repeated_rows,
    CAST(0 AS BIGINT) AS orphan_rows
FROM dim_sensor
UNION ALL SELECT 'dim_location', count(*), count(*) - count(DISTINCT location_id), 0 FROM dim_location
UNION ALL SELECT 'dim_time', count(*), count(*) - count(DISTINCT time_id), 0 FROM dim_time
UNION ALL
SELECT 'fact_' || fact_table, count(time_id),
    count(time_id) - count(DISTINCT (location_id, time_id, sensor_id)) FILTER (time_id IS NOT NULL),
    count(time_id) FILTER (
        sensor_id NOT IN (SELECT sensor_id FROM dim_sensor) OR location_id NOT IN (SELECT location_id FROM dim_location)
            OR time_id NOT IN (SELECT time_id FROM dim_time)
    )
FROM (VALUES ('concentration'), ('temperature')) AS labels (fact_table) LEFT JOIN all_facts USING (fact_table)
GROUP BY fact_table
