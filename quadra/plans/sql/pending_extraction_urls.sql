-- Targets with no finished extraction; URLs with only errors are retried.
WITH targets AS (
    SELECT source_url AS url, arg_min(id, id) AS id, arg_min(source, id) AS source
    FROM listings
    WHERE latitude IS NULL AND source_url IS NOT NULL AND source_url <> ''
      AND source IN (SELECT source FROM agencies WHERE has_map)
    GROUP BY source_url
)
SELECT * FROM targets t
    WHERE NOT EXISTS (SELECT 1 FROM extraction_log e WHERE e.url = t.url AND e.status <> 'erro')
