-- uses: winning_areas
-- The time zone of each point that has one.
SELECT lat, lon, timezone FROM winning_areas WHERE layer = 'timezone'
