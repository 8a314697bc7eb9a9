-- uses: location_distances
WITH RECURSIVE near AS (
    SELECT location_id, neighbour_id FROM location_distances WHERE distance_m <= 1000
), core AS (
    SELECT location_id FROM near GROUP BY ALL HAVING count(*) >= 2
), reached (origin, location_id) AS (
    SELECT location_id, location_id FROM core
    UNION
    SELECT origin, neighbour_id FROM reached JOIN core USING (location_id) JOIN near USING (location_id)
), members AS (
    SELECT location_id, min(origin) AS cluster_id FROM reached GROUP BY ALL
)
SELECT location_id,
    CASE WHEN location_id IN (FROM core) THEN 'core' WHEN cluster_id IS NULL THEN 'isolated' ELSE 'border' END AS kind,
    cluster_id, nullif(count(cluster_id) OVER (PARTITION BY cluster_id), 0) AS cluster_size
FROM dim_location LEFT JOIN members USING (location_id)
