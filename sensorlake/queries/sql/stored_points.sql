-- The distinct points of the stored locations.
SELECT DISTINCT latitude AS lat, longitude AS lon FROM dim_location
