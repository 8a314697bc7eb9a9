-- uses: measured_points AS points
-- For each of `points` and each layer, the most specific area that holds it.
WITH edges AS (
    SELECT area_id, ring[slot].lon AS x1, ring[slot].lat AS y1,
        ring[slot % len(ring) + 1].lon AS x2, ring[slot % len(ring) + 1].lat AS y2
    FROM (SELECT area_id, ring, generate_subscripts(ring, 1) AS slot
        FROM (SELECT area_id, unnest(rings) AS ring FROM boundaries))
), holding AS (
    SELECT lat, lon, area_id
    FROM points JOIN edges ON least(y1, y2) <= lat AND lat < greatest(y1, y2)
    WHERE lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
    GROUP BY ALL HAVING count(*) % 2 = 1
)
SELECT lat, lon, layer, area_id, address, timezone
FROM holding JOIN boundaries USING (area_id)
QUALIFY row_number() OVER (PARTITION BY lat, lon, layer ORDER BY priority, area_id) = 1
