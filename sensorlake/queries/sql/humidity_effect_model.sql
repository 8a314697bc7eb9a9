-- uses: climate_observations
WITH freed AS (
    SELECT *, h - regr_intercept(h, t) OVER same_type - regr_slope(h, t) OVER same_type * t AS h_beyond_t
    FROM climate_observations WHERE h IS NOT NULL AND t IS NOT NULL
    WINDOW same_type AS (PARTITION BY sensor_type)
), by_humidity AS (
    SELECT *, if(var_pop(h_beyond_t) OVER same_type > 1e-12, regr_slope(y, h_beyond_t) OVER same_type, NULL)
        AS humidity_slope
    FROM freed WINDOW same_type AS (PARTITION BY sensor_type)
), fitted AS (
    SELECT *, regr_slope(y - humidity_slope * h, t) OVER same_type AS temperature_slope,
        regr_intercept(y - humidity_slope * h, t) OVER same_type AS intercept
    FROM by_humidity WINDOW same_type AS (PARTITION BY sensor_type)
)
SELECT sensor_type, count(*) AS row_count, intercept, humidity_slope, temperature_slope,
    sqrt(avg((y - intercept - humidity_slope * h - temperature_slope * t) ^ 2)) AS rms_error
FROM fitted GROUP BY ALL HAVING count(*) >= 100
