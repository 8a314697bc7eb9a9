-- uses: outdoor_facts
WITH hourly AS (
    SELECT location_id, ts, coalesce(timezone, 'UTC') AS zone_name, avg(p_1) AS p_1
    FROM outdoor_facts WHERE p_1 IS NOT NULL GROUP BY ALL
), daily AS (
    SELECT location_id, CAST(timezone(zone_name, timezone('UTC', ts)) AS DATE) AS day, avg(p_1) AS p_1
    FROM hourly GROUP BY ALL HAVING count(*) >= 18
)
SELECT location_id, CAST(year(day) AS INTEGER) AS local_year, count(*) AS valid_days,
    count(*) FILTER (p_1 > 50) AS exceedance_days, max(p_1) AS max_daily_mean
FROM daily GROUP BY ALL
