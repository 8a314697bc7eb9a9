-- uses: outdoor_facts
SELECT country, cal_year, cal_month, measure, count(*) AS value_count, quantile_cont(reading, 0.5) AS p50,
    quantile_cont(reading, 0.9) AS p90, quantile_cont(reading, 0.98) AS p98
FROM outdoor_facts UNPIVOT (reading FOR measure IN (p_1, p_2))
WHERE country <> ''
GROUP BY ALL
