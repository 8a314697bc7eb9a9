WITH cities AS (
    SELECT country, state, city, min(location_id) AS id, radians(arg_min(latitude, location_id)) AS lat,
        radians(arg_min(longitude, location_id)) AS lon
    FROM dim_location WHERE city <> '' GROUP BY ALL
), levels AS (
    SELECT id, time_id, median(p_1) AS level
    FROM fact_concentration JOIN dim_sensor USING (sensor_id) JOIN dim_location USING (location_id)
    JOIN cities USING (country, state, city)
    WHERE NOT is_indoor AND p_1 IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT a.id AS city_id, b.id AS other_city_id, CAST(unnest(range(-12, 13)) AS INTEGER) AS lag_hours, a.city,
        b.city AS other_city
    FROM cities AS a JOIN cities AS b ON a.id < b.id
    WHERE 2 * 6371 * asin(sqrt(least(1,
        sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2
    ))) <= 500
), shifted AS MATERIALIZED (
    SELECT pairs.*, time_id + lag_hours AS later, level AS x FROM pairs JOIN levels ON id = city_id
)
SELECT city_id, other_city_id, lag_hours, city, other_city, count(*) AS hour_count,
    CASE WHEN min(x) < max(x) AND min(level) < max(level) THEN corr(x, level) END AS correlation
FROM shifted JOIN levels ON id = other_city_id AND time_id = later
GROUP BY ALL HAVING count(*) >= 48
