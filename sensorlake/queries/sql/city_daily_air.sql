-- uses: outdoor_facts
SELECT country, state, city, day, count(*) AS location_count, CAST(sum(n) AS BIGINT) AS fact_rows,
    avg(p_1) AS mean_p_1, avg(p_2) AS mean_p_2, max(peak) AS max_p_1
FROM (
    SELECT country, state, city, day, location_id, count(*) AS n, max(p_1) AS peak, avg(p_1) AS p_1, avg(p_2) AS p_2
    FROM outdoor_facts WHERE city <> '' AND country <> '' GROUP BY ALL
)
GROUP BY ALL
