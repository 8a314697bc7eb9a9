-- uses: hourly_means, all_facts
WITH winners AS (
    SELECT * EXCLUDE (file_name, reading_count, staged_at)
    FROM hourly_means
    JOIN (SELECT file_name, max(staged_at) AS staged_at FROM raw_readings GROUP BY ALL) USING (file_name)
    SEMI JOIN dim_sensor USING (sensor_id)
    SEMI JOIN dim_location USING (location_id)
    QUALIFY row_number() OVER (PARTITION BY fact_table, location_id, time_id, sensor_id
        ORDER BY staged_at DESC, file_name DESC) = 1
)
SELECT *, 'kept' AS action FROM all_facts ANTI JOIN winners USING (fact_table, location_id, time_id, sensor_id)
UNION ALL
SELECT *, 'replaced' FROM winners SEMI JOIN all_facts USING (fact_table, location_id, time_id, sensor_id)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN all_facts USING (fact_table, location_id, time_id, sensor_id)
