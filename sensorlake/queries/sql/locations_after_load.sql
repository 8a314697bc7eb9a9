-- uses: transform_locations, stored_keys
-- The location dimension once the sensor files are loaded.
SELECT * FROM dim_location WHERE location_id IN (SELECT location_id FROM stored_keys WHERE kind = 'location')
UNION ALL BY NAME SELECT * FROM transform_locations
