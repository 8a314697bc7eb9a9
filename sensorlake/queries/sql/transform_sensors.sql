-- uses: file_verdicts, stored_keys
SELECT sensor_id, sensor_type, contains(file_name, 'indoor') AS is_indoor
FROM file_verdicts ANTI JOIN (SELECT sensor_id FROM stored_keys WHERE kind = 'sensor') USING (sensor_id)
WHERE status = 'accepted'
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY file_name) = 1
