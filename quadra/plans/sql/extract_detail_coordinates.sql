-- The rewritten extraction file: every finished row plus this run's outcome of
-- each pending target that has a fetch (first usable fetch, else the last).
WITH targets AS (
    SELECT source_url AS url, arg_min(id, id) AS id, arg_min(source, id) AS source
    FROM listings
    WHERE latitude IS NULL AND source_url IS NOT NULL AND source_url <> ''
      AND source IN (SELECT source FROM agencies WHERE has_map)
    GROUP BY source_url
), pending AS (
    SELECT * FROM targets t
    WHERE NOT EXISTS (SELECT 1 FROM extraction_log e WHERE e.url = t.url AND e.status <> 'erro')
), located AS (
    SELECT *, CASE WHEN a1 <> 0 AND b1 <> 0 THEN a1 WHEN a2 <> 0 AND b2 <> 0 THEN a2 WHEN a3 <> 0 AND b3 <> 0 THEN a3 WHEN a4 <> 0 AND b4 <> 0 THEN a4 WHEN a5 <> 0 AND b5 <> 0 THEN a5 END AS lat, CASE WHEN a1 <> 0 AND b1 <> 0 THEN b1 WHEN a2 <> 0 AND b2 <> 0 THEN b2 WHEN a3 <> 0 AND b3 <> 0 THEN b3 WHEN a4 <> 0 AND b4 <> 0 THEN b4 WHEN a5 <> 0 AND b5 <> 0 THEN b5 END AS lng FROM (
        SELECT *,
           TRY_CAST(regexp_extract(html, 'lat=(-?\d+\.\d+)&(?:amp;)?lng=(-?\d+\.\d+)', 1) AS DOUBLE) AS a1, TRY_CAST(regexp_extract(html, 'lat=(-?\d+\.\d+)&(?:amp;)?lng=(-?\d+\.\d+)', 2) AS DOUBLE) AS b1,
           TRY_CAST(regexp_extract(html, 'setView\(\[\s*(-?\d+\.\d+)\s*,\s*(-?\d+\.\d+)', 1) AS DOUBLE) AS a2, TRY_CAST(regexp_extract(html, 'setView\(\[\s*(-?\d+\.\d+)\s*,\s*(-?\d+\.\d+)', 2) AS DOUBLE) AS b2,
           TRY_CAST(regexp_extract(html, 'L\.marker\(\[\s*(-?\d+\.\d+)\s*,\s*(-?\d+\.\d+)', 1) AS DOUBLE) AS a3, TRY_CAST(regexp_extract(html, 'L\.marker\(\[\s*(-?\d+\.\d+)\s*,\s*(-?\d+\.\d+)', 2) AS DOUBLE) AS b3,
           TRY_CAST(regexp_extract(html, '!3d(-?\d+\.\d+)!4d(-?\d+\.\d+)', 1) AS DOUBLE) AS a4, TRY_CAST(regexp_extract(html, '!3d(-?\d+\.\d+)!4d(-?\d+\.\d+)', 2) AS DOUBLE) AS b4,
           TRY_CAST(regexp_extract(html, 'data-lat=["''](-?\d+\.\d+)["''][^>]*data-ln?g=["''](-?\d+\.\d+)["'']', 1) AS DOUBLE) AS a5, TRY_CAST(regexp_extract(html, 'data-lat=["''](-?\d+\.\d+)["''][^>]*data-ln?g=["''](-?\d+\.\d+)["'']', 2) AS DOUBLE) AS b5,
           1 AS _one
        FROM fetched_pages
    )
    WHERE url IN (SELECT url FROM pending)
), classified AS (
    SELECT page_id, url, fetched_at, http_status,
           CASE WHEN html IS NULL AND http_status IN (404, 410) THEN 'removido'
                WHEN html IS NULL THEN 'erro'
                WHEN lat IS NULL THEN 'sem_mapa'
                WHEN lat BETWEEN -26.5 AND -25.0 AND lng BETWEEN -53.8 AND -52.4 THEN 'ok'
                ELSE 'fora_da_regiao' END AS status,
           lat AS latitude, lng AS longitude
    FROM located
), first_ok AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS rn
                   FROM classified WHERE status <> 'erro') WHERE rn = 1
), last_fetch AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
                   FROM classified) WHERE rn = 1
), outcome AS (
    SELECT l.url,
           CASE WHEN f.url IS NOT NULL THEN f.status ELSE l.status END AS status,
           CASE WHEN f.url IS NOT NULL THEN f.latitude ELSE l.latitude END AS latitude,
           CASE WHEN f.url IS NOT NULL THEN f.longitude ELSE l.longitude END AS longitude,
           CASE WHEN f.url IS NOT NULL THEN f.http_status ELSE l.http_status END AS http_status
    FROM last_fetch l LEFT JOIN first_ok f ON f.url = l.url
), run AS (
    SELECT p.id, p.source, p.url, o.latitude, o.longitude, o.status, o.http_status
    FROM pending p JOIN outcome o ON o.url = p.url
), done AS (
    SELECT id, source, url, latitude, longitude, status, http_status FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq DESC) AS rn
        FROM extraction_log WHERE status <> 'erro'
    ) WHERE rn = 1
)
SELECT * FROM done
UNION ALL
SELECT * FROM run
