-- uses: outdoor_facts
WITH high AS (
    SELECT location_id, ts, avg(p_1) AS level FROM outdoor_facts GROUP BY ALL HAVING avg(p_1) > 50
), starts AS (
    SELECT *, lag(ts) OVER (PARTITION BY location_id ORDER BY ts) IS DISTINCT FROM ts - INTERVAL 1 HOUR AS is_start
    FROM high
)
SELECT location_id, start_ts, max(ts) + INTERVAL 1 HOUR AS end_ts, count(*) AS hour_count, avg(level) AS mean_p_1,
    max(level) AS peak_p_1
FROM (SELECT *, max(if(is_start, ts, NULL)) OVER (PARTITION BY location_id ORDER BY ts) AS start_ts FROM starts)
GROUP BY location_id, start_ts HAVING count(*) >= 3
