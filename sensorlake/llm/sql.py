"""DuckDB reference queries for the operator results expressible in SQL. Tests compare the operators against them."""

# Each document's size, plus its source's size and target. The water-filling level is the maximum of the levels implied
# by each possible number of capped sources, taken in the order in which they reach their cap.
SOURCE_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER filled - source_size))::DOUBLE
           / (sum(weight) OVER () - sum(weight) OVER filled + weight) AS level
    FROM sources WINDOW filled AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(weight * (SELECT max(level) FROM levels), 2.0 * source_size) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

# For each document with at least five words, count the others with Jaccard similarity >= 0.8 on five-word shingles.
JACCARD_LINK_COUNTS = r"""
WITH words AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS shingle
    FROM words
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
)
SELECT shared.doc_id, count(*) - 1 AS n_links
FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other_id
WHERE 5 * shared >= 4 * (a.size + b.size - shared)
GROUP BY ALL
"""
