-- uses: particle_facts
WITH usable AS (
    SELECT * FROM particle_facts WHERE p_1 IS NOT NULL AND city <> ''
), levels AS (
    SELECT country, state, city, time_id, avg(p_1) AS level
    FROM (SELECT country, state, city, time_id, location_id, avg(p_1) AS p_1 FROM usable WHERE NOT is_indoor
        GROUP BY ALL)
    GROUP BY ALL
)
SELECT sensor_id, location_id, count(*) AS hour_count, avg(p_1) AS indoor_mean, avg(level) AS outdoor_mean,
    avg(p_1) / nullif(avg(level), 0) AS ratio
FROM usable JOIN levels USING (country, state, city, time_id)
WHERE is_indoor
GROUP BY ALL
