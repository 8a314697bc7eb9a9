-- uses: clean_rows
SELECT time_id, ts, CAST(year(ts) AS SMALLINT) AS cal_year, CAST(month(ts) AS SMALLINT) AS cal_month,
    CAST(isodow(ts) - 1 AS SMALLINT) AS day_of_week, isodow(ts) >= 6 AS isweekend
FROM (SELECT DISTINCT time_id, date_trunc('hour', ts) AS ts FROM clean_rows)
