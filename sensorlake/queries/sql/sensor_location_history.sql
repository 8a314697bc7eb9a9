WITH instants AS (
    SELECT sensor_id, ts, min(location_id) AS location_id
    FROM raw_readings WHERE sensor_id IS NOT NULL AND location_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
), moves AS (
    SELECT *, location_id IS DISTINCT FROM lag(location_id) OVER (PARTITION BY sensor_id ORDER BY ts) AS moved
    FROM instants
), stays AS (
    SELECT *, CAST(sum(CAST(moved AS INTEGER)) OVER (PARTITION BY sensor_id ORDER BY ts) AS INTEGER) AS stay_no
    FROM moves
)
SELECT sensor_id, stay_no, location_id, min(ts) AS valid_from,
    lead(min(ts)) OVER (PARTITION BY sensor_id ORDER BY stay_no) AS valid_to, count(*) AS instants
FROM stays GROUP BY sensor_id, stay_no, location_id
