-- uses: all_facts, added_facts
SELECT *, false AS is_new FROM all_facts
UNION ALL
SELECT * EXCLUDE (file_name), true FROM added_facts
