-- uses: particle_facts
SELECT p_1, p_2, ts FROM particle_facts WHERE location_id = 328 AND day = DATE '2023-04-08'
ORDER BY ts, sensor_id LIMIT 100
