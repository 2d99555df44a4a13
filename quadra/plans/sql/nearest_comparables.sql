-- For every valid request, its k most similar sane listings of the same town and
-- type (k = 3 free, 10 premium), ranked over the whole pool.
WITH req AS (
    SELECT request_id, municipality_id, property_type, COALESCE(NULLIF(neighborhood, ''), '') AS hood_key,
           area_m2, COALESCE(tier, 'free') AS tier, CASE WHEN area_m2 IS NULL OR isnan(area_m2) OR area_m2 <= 0 OR municipality_id IS NULL OR property_type IS NULL
                 OR COALESCE(tier, 'free') NOT IN ('free', 'premium') THEN 'invalid_request' ELSE 'valid' END AS status
    FROM valuation_requests
), pool AS (
    SELECT * FROM properties WHERE price_per_m2 BETWEEN 10 AND 20000 AND property_type IS NOT NULL
), ranked AS (
    SELECT r.request_id, r.tier, p.*,
           CAST(row_number() OVER (PARTITION BY r.request_id ORDER BY
               CASE WHEN p.neighborhood IS NULL THEN 0 WHEN p.neighborhood = r.hood_key THEN 1 ELSE 2 END,
               abs(COALESCE(p.area_m2, 0) - r.area_m2), p.id) AS INTEGER) AS rank
    FROM req r JOIN pool p ON p.municipality_id = r.municipality_id AND p.property_type = r.property_type
    WHERE r.status = 'valid'
)
SELECT request_id, rank, id, neighborhood, external_id, property_type, price_brl, area_m2, price_per_m2,
       source_url, title, collected_at
FROM ranked WHERE rank <= CASE WHEN tier = 'premium' THEN 10 ELSE 3 END
