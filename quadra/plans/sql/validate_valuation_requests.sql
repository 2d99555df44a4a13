-- Every valuation request with its effective tier and validity.
SELECT request_id, municipality_id, property_type, NULLIF(neighborhood, '') AS neighborhood, area_m2,
       COALESCE(tier, 'free') AS tier,
       CASE WHEN area_m2 IS NULL OR isnan(area_m2) OR area_m2 <= 0 OR municipality_id IS NULL OR property_type IS NULL
                 OR COALESCE(tier, 'free') NOT IN ('free', 'premium') THEN 'invalid_request' ELSE 'valid' END AS status
FROM valuation_requests
