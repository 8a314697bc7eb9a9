-- uses: file_rows, file_verdicts
-- The clean readings of accepted sensor files.
SELECT *, date_diff('hour', TIMESTAMP '2015-01-01', date_trunc('hour', ts)) AS time_id
FROM file_rows SEMI JOIN (SELECT object_key FROM file_verdicts WHERE status = 'accepted') USING (object_key)
WHERE sensor_id IS NOT NULL AND location_id IS NOT NULL AND ts IS NOT NULL
    AND (NOT list_contains(names, 'temperature') OR temperature BETWEEN -60 AND 60)
    AND (NOT list_contains(names, 'humidity') OR humidity BETWEEN 0 AND 100)
    AND (NOT list_contains(names, 'pressure') OR pressure BETWEEN 80000 AND 120000)
    AND (NOT list_contains(names, 'P1') OR p_1 BETWEEN 0 AND 1000)
    AND (NOT list_contains(names, 'P2') OR p_2 BETWEEN 0 AND 1000)
