-- uses: clean_rows
WITH firsts AS (
    SELECT sensor_id, ts, p_1 FROM clean_rows WHERE p_1 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id, ts ORDER BY staged_at, file_name, line_no) = 1
), surrounded AS (
    SELECT *, list_sort(list(p_1) OVER (PARTITION BY sensor_id ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING))
        AS around
    FROM firsts
)
SELECT sensor_id, ts, p_1, around[6] AS local_median,
    list_sort([abs(other - around[6]) FOR other IN around])[6] AS local_spread
FROM surrounded
WHERE len(around) = 11 AND abs(p_1 - local_median) > 10 AND abs(p_1 - local_median) > 6 * local_spread
