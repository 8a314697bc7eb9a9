-- uses: all_facts
WITH RECURSIVE postings AS (
    SELECT DISTINCT location_id, sensor_id FROM all_facts
), reached (origin, location_id) AS (
    SELECT location_id, location_id FROM postings
    UNION
    SELECT origin, there.location_id FROM reached JOIN postings AS here USING (location_id)
    JOIN postings AS there USING (sensor_id)
)
SELECT origin AS location_id, min(postings.location_id) AS lineage_id,
    count(DISTINCT postings.location_id) AS location_count,
    count(DISTINCT sensor_id) AS sensor_count
FROM reached JOIN postings USING (location_id)
GROUP BY origin
