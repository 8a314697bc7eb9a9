-- uses: outdoor_facts
WITH cities AS (
    SELECT cal_year, cal_month, country, state, city, count(*) AS location_count, avg(p_1) AS mean_p_1
    FROM (
        SELECT cal_year, cal_month, country, state, city, location_id, avg(p_1) AS p_1
        FROM outdoor_facts WHERE p_1 IS NOT NULL AND city <> '' AND country <> '' GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT cal_year, cal_month, country, CAST(row_number() OVER ranking AS INTEGER) AS city_rank, state, city,
    location_count, mean_p_1
FROM cities
WINDOW ranking AS (PARTITION BY cal_year, cal_month, country ORDER BY round(mean_p_1, 6) DESC, state, city)
QUALIFY city_rank <= 5
