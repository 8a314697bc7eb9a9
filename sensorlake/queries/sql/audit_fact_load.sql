-- uses: zone_fact_outcomes
SELECT object_key, line_no, fact_table, reason,
    CASE WHEN reason <> 'malformed' THEN COLUMNS(['location_id', 'time_id', 'sensor_id']) END
FROM zone_fact_outcomes WHERE reason IS NOT NULL
