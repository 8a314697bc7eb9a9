-- uses: stored_points AS points, reverse_geocode, point_zones
WITH refreshed AS (
    SELECT location_id, latitude, longitude,
        if(area_id IS NULL, old.city, found.city) AS city,
        if(area_id IS NULL, old.country, found.country) AS country,
        if(area_id IS NULL, old.state, found.state) AS state,
        if(area_id IS NULL, old.zipcode, found.zipcode) AS zipcode,
        if(area_id IS NULL, old.country_code, found.country_code) AS country_code,
        coalesce(zones.timezone, old.timezone) AS timezone
    FROM dim_location AS old
    LEFT JOIN reverse_geocode AS found ON found.lat = latitude AND found.lon = longitude
    LEFT JOIN point_zones AS zones ON zones.lat = latitude AND zones.lon = longitude
)
SELECT *, location_id IN (SELECT location_id FROM (FROM refreshed EXCEPT FROM dim_location)) AS changed FROM refreshed
