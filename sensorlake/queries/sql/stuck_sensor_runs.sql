-- uses: stream_distinct_readings AS first_arrivals
WITH runs AS (
    SELECT sensor_id, measure, ts, stuck_value,
        row_number() OVER (PARTITION BY sensor_id, measure ORDER BY ts)
            - row_number() OVER (PARTITION BY sensor_id, measure, stuck_value ORDER BY ts) AS run
    FROM first_arrivals UNPIVOT (stuck_value FOR measure IN (temperature, humidity, pressure, p_1, p_2))
)
SELECT sensor_id, measure, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS reading_count, stuck_value
FROM runs GROUP BY sensor_id, measure, stuck_value, run
HAVING count(*) >= 12 AND max(ts) >= min(ts) + INTERVAL 1 HOUR
