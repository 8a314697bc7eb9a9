-- uses: align_facts
SELECT p_1, p_2, temperature, humidity, pressure, if(particle_sensor_id IS NULL, NULL, pairs.ts) AS ts
FROM align_facts AS pairs WHERE location_id = 66068 AND CAST(pairs.ts AS DATE) = DATE '2023-04-08'
