-- uses: zone_fact_outcomes, all_facts
SELECT *, false AS is_new FROM all_facts
UNION ALL
SELECT * EXCLUDE (object_key, line_no, reason), true FROM zone_fact_outcomes WHERE reason IS NULL
