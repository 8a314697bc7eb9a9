-- uses: daily_levels
SELECT cells_per_degree, CAST(floor(latitude * cells_per_degree) AS INTEGER) AS lat_cell,
    CAST(floor(longitude * cells_per_degree) AS INTEGER) AS lon_cell, day, count(*) AS location_count,
    avg(p_1) AS mean_p_1, max(p_1) AS max_p_1
FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM daily_levels)
GROUP BY ALL
