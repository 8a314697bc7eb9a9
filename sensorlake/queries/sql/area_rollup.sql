-- uses: particle_facts
SELECT CASE grouping(country, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country'
    ELSE 'all' END AS area_level,
    cal_year, cal_month, country, state, city, count(*) AS fact_rows, count(DISTINCT location_id) AS location_count,
    count(DISTINCT sensor_id) AS sensor_count, avg(p_1) AS mean_p_1, avg(p_2) AS mean_p_2
FROM particle_facts
GROUP BY cal_year, cal_month, ROLLUP (country, state, city)
