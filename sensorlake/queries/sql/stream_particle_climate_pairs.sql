-- uses: timely_rows
SELECT dust.location_id, dust.sensor_id AS particle_sensor_id, dust.ts AS particle_ts, dust.p_1,
    air.sensor_id AS climate_sensor_id, air.ts AS climate_ts, air.temperature, air.humidity
FROM timely_rows AS dust
JOIN timely_rows AS air
    ON air.location_id = dust.location_id AND air.ts BETWEEN dust.ts - INTERVAL 5 MINUTE AND dust.ts + INTERVAL 5 MINUTE
WHERE dust.p_1 IS NOT NULL AND air.temperature IS NOT NULL
