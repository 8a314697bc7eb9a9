-- uses: all_facts
WITH active AS (
    SELECT DISTINCT sensor_id, sensor_type, CAST(ts AS DATE) AS day
    FROM all_facts JOIN dim_time USING (time_id) JOIN dim_sensor USING (sensor_id)
), lives AS (
    SELECT sensor_id, sensor_type, min(day) AS first_day, max(day) AS last_day FROM active GROUP BY ALL
), counts AS (
    SELECT day, sensor_type, count(*) AS active_sensors, count(*) FILTER (day = first_day) AS new_sensors,
        count(*) FILTER (day = last_day) AS last_seen_sensors
    FROM active JOIN lives USING (sensor_id, sensor_type) GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM lives WHERE lives.sensor_type = counts.sensor_type AND first_day <= day)
    AS sensors_so_far
FROM counts
