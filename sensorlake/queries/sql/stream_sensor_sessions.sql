WITH gaps AS (
    SELECT sensor_id, ts, ts > lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) + INTERVAL 30 MINUTE AS follows_silence
    FROM raw_readings WHERE sensor_id IS NOT NULL AND staged_at >= ts AND staged_at < ts + INTERVAL 72 HOUR
), numbered AS (
    SELECT *, count(*) FILTER (follows_silence) OVER (PARTITION BY sensor_id ORDER BY ts) AS session_no FROM gaps
)
SELECT sensor_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS reading_count FROM numbered
GROUP BY sensor_id, session_no
