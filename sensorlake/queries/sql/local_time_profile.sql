-- uses: outdoor_facts
SELECT country, isodow(clock) >= 6 AS local_weekend, CAST(hour(clock) AS INTEGER) AS local_hour, count(*) AS fact_rows,
    avg(p_1) AS mean_p_1, avg(p_2) AS mean_p_2
FROM (SELECT *, timezone(timezone, timezone('UTC', ts)) AS clock FROM outdoor_facts WHERE timezone IS NOT NULL)
GROUP BY ALL
