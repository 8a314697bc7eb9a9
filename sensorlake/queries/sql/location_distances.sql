-- Whole metres between all pairs of locations that are within about 55 km from north to south.
SELECT a.location_id, b.location_id AS neighbour_id, CAST(round(2 * 6371000 * asin(sqrt(least(1,
    sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2
)))) AS BIGINT) AS distance_m
FROM dim_location AS a
JOIN dim_location AS b ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5 AND a.location_id <> b.location_id
