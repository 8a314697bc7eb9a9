-- uses: all_facts, fingerprint_fact_days
SELECT facts.* EXCLUDE (day), fingerprint AS batch_name
FROM (SELECT all_facts.*, CAST(ts AS DATE) AS day FROM all_facts JOIN dim_time USING (time_id)) AS facts
JOIN fingerprint_fact_days USING (fact_table, day)
