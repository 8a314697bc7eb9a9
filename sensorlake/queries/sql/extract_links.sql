SELECT page_id, CAST(generate_subscripts(quoted, 1) AS INTEGER) AS link_no, url, unnest(quoted)[2:-2] AS href
FROM (
    SELECT page_id, url,
        regexp_extract_all(html, '(?i)<a\s(?:(?:"[^"]*"|''[^'']*''|[^>"''])*?\s)??href\s*=\s*("[^"]*"|''[^'']*'')', 1)
            AS quoted
    FROM listing_pages
)
