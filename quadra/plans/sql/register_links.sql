-- One registered row per distinct URL of earlier link files; the first source by
-- agency priority wins (unknown sources after all, then by text).
WITH ranked AS (
    SELECT l.url, l.source,
           row_number() OVER (PARTITION BY l.url ORDER BY (l.source IS NULL), COALESCE(a.source_order, 2147483647), l.source) AS rn
    FROM link_log l LEFT JOIN agencies a ON a.source = l.source
)
SELECT url, source,
       string_split(string_split(url, '/')[-1], '-')[-1] AS listing_ref,
       'pendente_extracao' AS status, DATE '2026-12-31' AS collected_on
FROM ranked WHERE rn = 1
