-- Extraction status of every fetch from its HTTP outcome and embedded point.
WITH located AS (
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
), classified AS (
    SELECT page_id, url, fetched_at, http_status,
           CASE WHEN html IS NULL AND http_status IN (404, 410) THEN 'removido'
                WHEN html IS NULL THEN 'erro'
                WHEN lat IS NULL THEN 'sem_mapa'
                WHEN lat BETWEEN -26.5 AND -25.0 AND lng BETWEEN -53.8 AND -52.4 THEN 'ok'
                ELSE 'fora_da_regiao' END AS status,
           lat AS latitude, lng AS longitude
    FROM located
)
SELECT page_id, url, http_status, status, latitude, longitude FROM classified
