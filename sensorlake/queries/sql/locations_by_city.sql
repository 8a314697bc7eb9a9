-- uses: particle_facts
SELECT city, count(DISTINCT location_id) AS location_count
FROM particle_facts WHERE cal_year = 2023 AND country = 'Germany' AND city <> '' GROUP BY ALL
