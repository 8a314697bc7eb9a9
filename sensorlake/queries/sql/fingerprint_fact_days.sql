-- uses: all_facts
WITH texts AS (
    SELECT fact_table, CAST(ts AS DATE) AS day, concat_ws('|', location_id, time_id, sensor_id, array_to_string([
        coalesce(CAST(CAST(floor(measure * 1000000) AS BIGINT) AS VARCHAR), 'null')
        FOR measure IN if(fact_table = 'concentration', [p_1, p_2], [temperature, humidity, pressure])
    ], '|')) AS row_text
    FROM all_facts JOIN dim_time USING (time_id)
)
SELECT fact_table, day, count(*) AS row_count,
    sha256(count(*) || ':' || sum(CAST('0x' || sha256(row_text)[:15] AS BIGINT))) AS fingerprint
FROM texts GROUP BY fact_table, day
