-- Audit figures of applying extracted coordinates to listings.
WITH upd AS (
    SELECT url, latitude, longitude FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq DESC) AS rn FROM extraction_log
        WHERE status = 'ok' AND latitude IS NOT NULL AND longitude IS NOT NULL AND url <> ''
    ) WHERE rn = 1
), applied AS (
    SELECT t.neighborhood_raw, u.url IS NOT NULL AS updated,
           CASE WHEN u.url IS NOT NULL THEN u.latitude ELSE t.latitude END AS latitude,
           CASE WHEN u.url IS NOT NULL THEN u.longitude ELSE t.longitude END AS longitude
    FROM listings t LEFT JOIN upd u ON u.url = t.source_url
)
SELECT (SELECT COUNT(*) FROM upd) AS updates,
       (SELECT COUNT(*) FROM applied WHERE updated) AS rows_updated,
       (SELECT COUNT(*) FROM upd WHERE url NOT IN (SELECT source_url FROM listings WHERE source_url IS NOT NULL)) AS unmatched_updates,
       (SELECT COUNT(*) FROM applied WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS rows_with_coordinates,
       (SELECT COUNT(*) FROM applied WHERE latitude IS NULL OR longitude IS NULL) AS rows_without_coordinates,
       (SELECT COUNT(DISTINCT neighborhood_raw) FROM applied) AS distinct_neighborhoods,
       (SELECT COUNT(*) FROM applied WHERE neighborhood_raw IS NULL) AS null_neighborhoods
