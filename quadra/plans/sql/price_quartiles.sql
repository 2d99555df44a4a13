-- Sane price-per-m² quartiles per town and type, and per town, type and neighborhood.
WITH sane AS (
    SELECT * FROM properties WHERE price_per_m2 BETWEEN 10 AND 20000 AND property_type IS NOT NULL
)
SELECT municipality_id, property_type, NULL::VARCHAR AS neighborhood, COUNT(*) AS n,
       ROUND(CAST(quantile_cont(price_per_m2, 0.25) AS DECIMAL(28,10)), 2)::DOUBLE AS p25_pm2,
           ROUND(CAST(quantile_cont(price_per_m2, 0.5) AS DECIMAL(28,10)), 2)::DOUBLE AS median_pm2,
           ROUND(CAST(quantile_cont(price_per_m2, 0.75) AS DECIMAL(28,10)), 2)::DOUBLE AS p75_pm2
FROM sane GROUP BY municipality_id, property_type
UNION ALL
SELECT municipality_id, property_type, neighborhood, COUNT(*) AS n,
       ROUND(CAST(quantile_cont(price_per_m2, 0.25) AS DECIMAL(28,10)), 2)::DOUBLE AS p25_pm2,
           ROUND(CAST(quantile_cont(price_per_m2, 0.5) AS DECIMAL(28,10)), 2)::DOUBLE AS median_pm2,
           ROUND(CAST(quantile_cont(price_per_m2, 0.75) AS DECIMAL(28,10)), 2)::DOUBLE AS p75_pm2
FROM sane WHERE neighborhood IS NOT NULL GROUP BY municipality_id, property_type, neighborhood
