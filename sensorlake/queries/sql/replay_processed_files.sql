-- uses: requeued_files AS sensor_files, offered_facts, added_facts
SELECT fact_table, CAST(TIMESTAMP '2015-01-01' + to_hours(time_id) AS DATE) AS day, count(*) AS offered,
    count(*) FILTER (is_orphan) AS orphans, count(is_added) AS added,
    count(*) FILTER (NOT is_orphan AND is_added IS NULL) AS ignored
FROM offered_facts
LEFT JOIN (SELECT *, true AS is_added FROM added_facts) USING (fact_table, location_id, time_id, sensor_id, file_name)
GROUP BY ALL
