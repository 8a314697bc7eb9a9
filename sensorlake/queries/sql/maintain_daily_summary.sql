-- uses: load_facts
SELECT location_id, CAST(TIMESTAMP '2015-01-01' + to_hours(time_id) AS DATE) AS day, count(*) AS fact_rows,
    avg(p_1) AS mean_p_1, max(p_1) AS max_p_1, avg(p_2) AS mean_p_2, max(p_2) AS max_p_2
FROM load_facts WHERE fact_table = 'concentration' GROUP BY ALL
