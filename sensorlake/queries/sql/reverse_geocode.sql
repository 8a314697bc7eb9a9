-- uses: winning_areas
SELECT lat, lon, area_id, coalesce(address.city, '') AS city, coalesce(address.state, '') AS state,
    coalesce(address.country, '') AS country, address.country_code AS country_code, address.postcode AS zipcode
FROM winning_areas WHERE layer = 'address'
