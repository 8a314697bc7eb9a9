-- Stands in for `stored_keys` when the warehouse starts empty.
SELECT '' AS kind, 0 AS location_id, 0 AS time_id, 0 AS sensor_id WHERE false
