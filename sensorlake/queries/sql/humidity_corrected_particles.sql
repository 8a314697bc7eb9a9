-- uses: climate_observations, humidity_effect_model
SELECT location_id, time_id, sensor_id, h AS humidity, p_1,
    if(humidity_slope > 0 AND h > 50, greatest(exp(y - humidity_slope * (h - 50)) - 1, 0), p_1) AS corrected_p_1
FROM climate_observations LEFT JOIN humidity_effect_model USING (sensor_type)
