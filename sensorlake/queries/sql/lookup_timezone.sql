-- uses: measured_points AS points, point_zones
SELECT lat, lon, timezone, reading_count FROM points LEFT JOIN point_zones USING (lat, lon)
