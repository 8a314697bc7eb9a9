-- uses: outdoor_facts
WITH per_location AS (
    SELECT location_id, ts, avg(p_1) AS p_1, avg(p_2) AS p_2, 2 * 6371 * asin(sqrt(least(1,
        sin(radians(latitude - 50.125) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(50.125)) * sin(radians(longitude - 8.625) / 2) ^ 2
    ))) AS km
    FROM outdoor_facts GROUP BY ALL
)
SELECT radius_km, ts, count(*) AS location_count, avg(p_1) AS mean_p_1, avg(p_2) AS mean_p_2
FROM per_location JOIN (VALUES (5), (50), (500)) AS circles (radius_km) ON km <= radius_km
GROUP BY ALL
