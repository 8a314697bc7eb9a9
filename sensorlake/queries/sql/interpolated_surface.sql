-- uses: daily_levels
WITH distances AS (
    SELECT location_id, lat_node, lon_node, 2 * 6371 * asin(sqrt(least(1,
        sin(radians(lat_node / 4 - latitude) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(lat_node / 4)) * sin(radians(lon_node / 4 - longitude) / 2) ^ 2
    ))) AS km
    FROM (
        SELECT *, unnest(range(-720, 720)) AS lon_node
        FROM dim_location JOIN range(-360, 361) AS grid (lat_node) ON abs(lat_node / 4 - latitude) < 0.5
    )
)
SELECT CAST(lat_node AS INTEGER) AS lat_node, CAST(lon_node AS INTEGER) AS lon_node, day, count(*) AS location_count,
    sum(p_1 / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2) AS estimate_p_1
FROM distances JOIN daily_levels USING (location_id)
WHERE km <= 30
GROUP BY ALL
