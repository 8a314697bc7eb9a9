-- uses: all_facts
WITH reported AS (
    SELECT DISTINCT sensor_id, time_id, true AS is_reported FROM all_facts
), expected AS (
    SELECT sensor_id, ts, is_reported, count(is_reported) OVER (PARTITION BY sensor_id ORDER BY ts) AS reports_so_far
    FROM (SELECT sensor_id, min(time_id) AS first_id, max(time_id) AS last_id FROM reported GROUP BY ALL)
    JOIN dim_time ON time_id BETWEEN first_id AND last_id
    LEFT JOIN reported USING (sensor_id, time_id)
), outages AS (
    SELECT sensor_id, count(*) AS outages, max(missed) AS longest
    FROM (SELECT sensor_id, reports_so_far, count(*) AS missed FROM expected WHERE is_reported IS NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT sensor_id, min(ts) AS first_ts, max(ts) AS last_ts, count(is_reported) AS reported_hours,
    count(ts) AS expected_hours,
    count(is_reported) / nullif(count(ts), 0) AS uptime, coalesce(max(outages), 0) AS outage_count,
    coalesce(max(longest), 0) AS longest_outage
FROM dim_sensor LEFT JOIN expected USING (sensor_id) LEFT JOIN outages USING (sensor_id)
GROUP BY ALL
