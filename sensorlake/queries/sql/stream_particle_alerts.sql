-- uses: timely_rows
WITH instants AS (
    SELECT sensor_id, ts, max(p_1) AS p_1 FROM timely_rows WHERE p_1 IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, p_1 > 50 AND lag(p_1) OVER series > 50 AND lag(p_1, 2) OVER series > 50 AS is_third,
        min(if(p_1 <= 35, ts, NULL)) OVER (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS closed_ts
    FROM instants WINDOW series AS (PARTITION BY sensor_id ORDER BY ts)
), opened AS (
    SELECT *, min(if(is_third, ts, NULL)) OVER (PARTITION BY sensor_id, closed_ts) AS opened_ts FROM marked
)
SELECT sensor_id, opened_ts, closed_ts, max(p_1) AS peak_p_1 FROM opened WHERE ts >= opened_ts GROUP BY ALL
