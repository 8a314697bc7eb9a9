-- uses: zone_rows, zone_fact_outcomes
WITH states AS (
    SELECT object_key, CASE
        WHEN reason IN ('malformed', 'no_measure') THEN 'unusable'
        WHEN reason IN ('no_sensor', 'no_location', 'no_time') THEN 'orphan'
        ELSE 'stored'
    END AS fate
    FROM zone_fact_outcomes
    UNION ALL
    SELECT object_key, if(is_complete AND CASE folder
        WHEN 'sensors' THEN sensor_id IS NOT NULL
        WHEN 'locations' THEN location_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
        ELSE time_id IS NOT NULL AND ts IS NOT NULL
            AND cal_year IS NOT NULL AND cal_month IS NOT NULL AND day_of_week IS NOT NULL
    END, 'stored', 'unusable')
    FROM zone_rows WHERE folder IN ('sensors', 'locations', 'time')
), files AS (
    SELECT object_key, strlen(csv_text) AS size_bytes,
        len([line FOR line IN string_split(csv_text, chr(10))[2:] IF line NOT IN ('', chr(13))]) AS data_rows,
        string_split(object_key, '/')[-2] IN ('sensors', 'locations', 'time', 'concentration', 'temperature') AS loads
    FROM transformed_files
)
SELECT object_key,
    CASE WHEN loads IS NOT TRUE THEN 'keep' WHEN bool_or(fate = 'orphan') THEN 'carry_over' ELSE 'reclaim' END AS action,
    size_bytes, data_rows, count(*) FILTER (fate = 'stored') AS stored_rows,
    count(*) FILTER (fate = 'unusable') AS unusable_rows, count(*) FILTER (fate = 'orphan') AS orphan_rows
FROM files LEFT JOIN states USING (object_key)
GROUP BY object_key, loads, size_bytes, data_rows
