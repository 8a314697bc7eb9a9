-- Both stored fact tables in one shape.
SELECT 'concentration' AS fact_table, location_id, time_id, sensor_id,
    NULL::DOUBLE AS temperature, NULL::DOUBLE AS humidity, NULL::DOUBLE AS pressure, p_1, p_2
FROM fact_concentration
UNION ALL
SELECT 'temperature', location_id, time_id, sensor_id, temperature, humidity, pressure, NULL, NULL FROM fact_temperature
