WITH known AS (
    SELECT *, lead(time_id) OVER series - time_id AS distance, lead(p_1) OVER series AS next_p_1
    FROM fact_concentration JOIN dim_time USING (time_id) WHERE p_1 IS NOT NULL
    WINDOW series AS (PARTITION BY location_id, sensor_id ORDER BY time_id)
)
SELECT location_id, sensor_id, ts, p_1, false AS is_filled FROM known
UNION ALL
SELECT location_id, sensor_id, ts + to_hours(step), p_1 + (next_p_1 - p_1) * step / distance, true
FROM known JOIN (VALUES (1), (2), (3)) AS steps (step) ON step < distance AND distance <= 4
