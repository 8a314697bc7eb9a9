-- uses: outdoor_facts
WITH RECURSIVE kept AS (
    SELECT sensor_id, (country, state, city, time_id) AS city_hour, ln(1 + p_1) AS y
    FROM outdoor_facts WHERE p_1 IS NOT NULL AND city <> ''
    QUALIFY count(*) OVER (PARTITION BY country, state, city, time_id) >= 3
), polish (sweep, sensor_id, row_count, shift) AS (
    SELECT 0, sensor_id, count(*), 0::DOUBLE FROM kept GROUP BY sensor_id
    UNION ALL
    SELECT sweep + 1, sensor_id, count(*), median(y - level)
    FROM (SELECT *, median(y - shift) OVER (PARTITION BY city_hour) AS level FROM kept JOIN polish USING (sensor_id)
        WHERE sweep < 5)
    GROUP BY sweep, sensor_id
)
SELECT sensor_id, row_count, exp(shift) AS gain FROM polish WHERE sweep = 5
