-- uses: particle_facts
SELECT country, count(DISTINCT location_id) AS location_count
FROM particle_facts WHERE cal_year = 2023 AND country <> '' GROUP BY ALL
