-- Estimated price and band of every request: neighborhood quartiles when that
-- sample has at least 3 sane rows, else the town and type quartiles.
WITH req AS (
    SELECT request_id, municipality_id, property_type, NULLIF(neighborhood, '') AS neighborhood, area_m2,
           CASE WHEN area_m2 IS NULL OR isnan(area_m2) OR area_m2 <= 0 OR municipality_id IS NULL OR property_type IS NULL
                 OR COALESCE(tier, 'free') NOT IN ('free', 'premium') THEN 'invalid_request' ELSE 'valid' END AS status
    FROM valuation_requests
), sane AS (
    SELECT * FROM properties WHERE price_per_m2 BETWEEN 10 AND 20000 AND property_type IS NOT NULL
), town AS (
    SELECT municipality_id, property_type, COUNT(*) AS n, ROUND(CAST(quantile_cont(price_per_m2, 0.25) AS DECIMAL(28,10)), 2)::DOUBLE AS p25_pm2,
           ROUND(CAST(quantile_cont(price_per_m2, 0.5) AS DECIMAL(28,10)), 2)::DOUBLE AS median_pm2,
           ROUND(CAST(quantile_cont(price_per_m2, 0.75) AS DECIMAL(28,10)), 2)::DOUBLE AS p75_pm2
    FROM sane GROUP BY municipality_id, property_type
), hood AS (
    SELECT municipality_id, property_type, neighborhood, COUNT(*) AS n, ROUND(CAST(quantile_cont(price_per_m2, 0.25) AS DECIMAL(28,10)), 2)::DOUBLE AS p25_pm2,
           ROUND(CAST(quantile_cont(price_per_m2, 0.5) AS DECIMAL(28,10)), 2)::DOUBLE AS median_pm2,
           ROUND(CAST(quantile_cont(price_per_m2, 0.75) AS DECIMAL(28,10)), 2)::DOUBLE AS p75_pm2
    FROM sane WHERE neighborhood IS NOT NULL GROUP BY municipality_id, property_type, neighborhood
), picked AS (
    SELECT r.request_id, r.area_m2,
           r.neighborhood IS NOT NULL AND COALESCE(h.n, 0) >= 3 AS use_hood,
           r.neighborhood IS NOT NULL AND COALESCE(h.n, 0) < 3 AS fell_back,
           CASE WHEN r.neighborhood IS NOT NULL AND COALESCE(h.n, 0) >= 3 THEN h.n ELSE t.n END AS n,
           CASE WHEN r.neighborhood IS NOT NULL AND COALESCE(h.n, 0) >= 3 THEN h.median_pm2 ELSE t.median_pm2 END AS med,
           CASE WHEN r.neighborhood IS NOT NULL AND COALESCE(h.n, 0) >= 3 THEN h.p25_pm2 ELSE t.p25_pm2 END AS p25,
           CASE WHEN r.neighborhood IS NOT NULL AND COALESCE(h.n, 0) >= 3 THEN h.p75_pm2 ELSE t.p75_pm2 END AS p75
    FROM req r
    LEFT JOIN town t ON t.municipality_id = r.municipality_id AND t.property_type = r.property_type
    LEFT JOIN hood h ON h.municipality_id = r.municipality_id AND h.property_type = r.property_type
                    AND h.neighborhood = r.neighborhood
    WHERE r.status = 'valid'
), flagged AS (
    SELECT *, COALESCE(n, 0) > 0 AND med IS NOT NULL AS found FROM picked
)
SELECT request_id,
       CASE WHEN found THEN 'ok' ELSE 'no_comparables' END AS status,
       CASE WHEN fell_back THEN 'tipo no municipio (bairro tinha amostra pequena)' ELSE 'bairro' END AS basis,
       CASE WHEN use_hood THEN 'neighborhood' ELSE 'municipality_type' END AS basis_level,
       COALESCE(n, 0)::BIGINT AS sample_size,
       CASE WHEN found THEN COALESCE(n, 0) >= 3 END AS reliable,
       CASE WHEN found THEN med END AS price_per_m2_median,
       CASE WHEN found THEN p25 END AS p25_pm2,
       CASE WHEN found THEN p75 END AS p75_pm2,
       CASE WHEN found THEN CASE WHEN abs(area_m2) < 1e17 THEN ROUND(CAST(med AS DECIMAL(12,2)) * CAST(area_m2 AS DECIMAL(24,6)), 2)::DOUBLE ELSE ROUND(med * area_m2, 2) END END AS estimated_price,
       CASE WHEN found THEN CASE WHEN abs(area_m2) < 1e17 THEN ROUND(CAST(p25 AS DECIMAL(12,2)) * CAST(area_m2 AS DECIMAL(24,6)), 2)::DOUBLE ELSE ROUND(p25 * area_m2, 2) END END AS low,
       CASE WHEN found THEN CASE WHEN abs(area_m2) < 1e17 THEN ROUND(CAST(p75 AS DECIMAL(12,2)) * CAST(area_m2 AS DECIMAL(24,6)), 2)::DOUBLE ELSE ROUND(p75 * area_m2, 2) END END AS high
FROM flagged
UNION ALL
SELECT request_id, 'invalid_request', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM req WHERE status <> 'valid'
