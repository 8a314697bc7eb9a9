-- uses: added_facts
SELECT * FROM added_facts
