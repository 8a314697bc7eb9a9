-- uses: daily_levels, nearest_locations
SELECT *, CASE WHEN mean_p_1 > 3 * neighbour_median THEN 'high' WHEN 3 * mean_p_1 < neighbour_median THEN 'low'
    ELSE 'normal' END AS verdict
FROM (
    SELECT own.location_id, own.day, own.p_1 AS mean_p_1, count(*) AS neighbour_count,
        median(other.p_1) AS neighbour_median
    FROM daily_levels AS own
    JOIN nearest_locations USING (location_id)
    JOIN daily_levels AS other ON other.location_id = neighbour_id AND other.day = own.day
    GROUP BY ALL HAVING count(*) >= 3
)
