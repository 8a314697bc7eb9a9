SELECT location_id, sensor_id, count(*) AS hour_count, avg(deviation) AS bias, sqrt(avg(deviation ^ 2)) AS rms_deviation
FROM (
    SELECT *, p_1 - median(p_1) OVER site_hour AS deviation
    FROM fact_concentration WHERE p_1 IS NOT NULL
    WINDOW site_hour AS (PARTITION BY location_id, time_id)
    QUALIFY count(*) OVER site_hour >= 2
)
GROUP BY ALL
