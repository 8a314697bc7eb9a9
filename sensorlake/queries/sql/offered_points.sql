-- uses: file_verdicts
-- The points in the first records of accepted sensor files.
SELECT DISTINCT lat, lon FROM file_verdicts WHERE status = 'accepted'
