-- uses: particle_facts
SELECT DISTINCT sensor_type, location_id
FROM particle_facts WHERE cal_year = 2023 AND day = DATE '2023-04-08' AND country = 'Germany' AND city = 'Frankfurt'
