-- uses: clean_rows
WITH latest AS (
    SELECT probes.location_id, probes.ts, humidity, damp.ts AS humidity_ts
    FROM (SELECT DISTINCT location_id, ts FROM clean_rows WHERE p_1 IS NOT NULL) AS probes
    JOIN clean_rows AS damp
        ON damp.location_id = probes.location_id AND damp.ts BETWEEN probes.ts - INTERVAL 30 MINUTE AND probes.ts
    WHERE humidity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY probes.location_id, probes.ts
        ORDER BY damp.ts DESC, sensor_id, file_name, line_no) = 1
)
SELECT file_name, line_no, sensor_id, location_id, ts, p_1, latest.humidity, humidity_ts
FROM clean_rows LEFT JOIN latest USING (location_id, ts)
WHERE p_1 IS NOT NULL
