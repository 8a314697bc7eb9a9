-- uses: judged_readings
SELECT CAST(staged_at AS DATE) AS staged_day, sensor_type, count(*) AS row_count,
    count(*) FILTER (reason IS NULL) AS clean,
    count(*) FILTER (reason = 'missing_key') AS missing_key,
    count(*) FILTER (reason = 'not_a_number') AS not_a_number,
    count(*) FILTER (reason = 'out_of_range') AS out_of_range,
    count(*) FILTER (reason IS NULL) / count(*) AS clean_share,
    count(*) - count(DISTINCT (file_name, line_no)) AS repeated,
    count(*) FILTER (staged_at >= ts + INTERVAL 72 HOUR) AS late,
    count(*) FILTER (ts > staged_at) AS from_future
FROM judged_readings GROUP BY ALL
