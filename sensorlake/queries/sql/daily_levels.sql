-- uses: outdoor_facts
-- Each location's mean outdoor p_1 per UTC day.
SELECT location_id, latitude, longitude, day, avg(p_1) AS p_1 FROM outdoor_facts WHERE p_1 IS NOT NULL GROUP BY ALL
