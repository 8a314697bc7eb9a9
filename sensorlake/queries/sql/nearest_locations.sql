-- uses: location_distances
SELECT location_id,
    CAST(row_number() OVER (PARTITION BY location_id ORDER BY distance_m, neighbour_id) AS INTEGER) AS neighbour_rank,
    neighbour_id, distance_m
FROM location_distances WHERE distance_m <= 50000
QUALIFY neighbour_rank <= 5
