-- uses: extract_links
WITH parents AS (
    SELECT '' AS parent
    UNION
    SELECT href FROM extract_links WHERE url = 'https://archive.example/' AND regexp_full_match(href, '[0-9]{4}/')
)
SELECT parent || href AS folder, TRY_CAST(href[:10] AS DATE) AS folder_date, count(*) AS link_count
FROM extract_links JOIN parents ON url = 'https://archive.example/' || parent
WHERE regexp_full_match(href, '[0-9]{4}-[0-9]{2}-[0-9]{2}/') AND folder_date IS NOT NULL
GROUP BY ALL
