-- The distinct finite points of the raw readings.
SELECT lat, lon, count(*) AS reading_count FROM raw_readings WHERE isfinite(lat) AND isfinite(lon) GROUP BY ALL
