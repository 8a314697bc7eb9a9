-- uses: offered_points AS points, file_verdicts, reverse_geocode, point_zones, stored_keys
SELECT location_id, lat AS latitude, lon AS longitude, city, country, state, zipcode, country_code, timezone
FROM file_verdicts
JOIN reverse_geocode USING (lat, lon)
LEFT JOIN point_zones USING (lat, lon)
ANTI JOIN (SELECT location_id FROM stored_keys WHERE kind = 'location') USING (location_id)
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY file_name) = 1
