-- uses: particle_facts
SELECT p_1, p_2, latitude, longitude, ts
FROM particle_facts WHERE country = 'Germany' AND city = 'Leverkusen' AND day = DATE '2023-03-20'
ORDER BY ts, location_id, sensor_id LIMIT 100
