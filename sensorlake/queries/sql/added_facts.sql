-- uses: offered_facts, stored_keys
-- The facts that a load of `sensor_files` inserts, with the file behind each.
SELECT * EXCLUDE (is_orphan)
FROM offered_facts
ANTI JOIN (SELECT kind AS fact_table, * FROM stored_keys) USING (fact_table, location_id, time_id, sensor_id)
WHERE NOT is_orphan
QUALIFY row_number() OVER (PARTITION BY fact_table, location_id, time_id, sensor_id ORDER BY file_name) = 1
