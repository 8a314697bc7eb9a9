-- uses: outdoor_facts
WITH RECURSIVE high AS (
    SELECT *, row_number() OVER (ORDER BY time_id, lat_cell, lon_cell) AS node
    FROM (
        SELECT time_id, ts, CAST(floor(latitude) AS INTEGER) AS lat_cell, CAST(floor(longitude) AS INTEGER) AS lon_cell,
            avg(p_1) AS level
        FROM outdoor_facts GROUP BY ALL HAVING avg(p_1) > 50
    )
), touching AS (
    SELECT a.node, b.node AS other
    FROM high AS a JOIN high AS b ON b.time_id BETWEEN a.time_id - 1 AND a.time_id + 1
    WHERE abs(a.lat_cell - b.lat_cell) <= 1
        AND (abs(a.lon_cell - b.lon_cell) <= 1 OR list_sort([a.lon_cell, b.lon_cell]) = [-180, 179])
), reached (origin, node) AS (
    SELECT node, node FROM touching GROUP BY node HAVING node = min(other)
    UNION
    SELECT origin, other FROM reached JOIN touching USING (node)
)
SELECT min(ts) AS start_ts, arg_min(lat_cell, node) AS lat_cell, arg_min(lon_cell, node) AS lon_cell,
    max(ts) AS last_ts,
    count(*) AS cell_hours, count(DISTINCT (lat_cell, lon_cell)) AS cell_count, max(level) AS peak_p_1
FROM high JOIN (SELECT node, min(origin) AS plume FROM reached GROUP BY ALL) USING (node)
GROUP BY plume
