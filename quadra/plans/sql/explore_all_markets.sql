-- Neighborhood statistics per town, market and property type, and for all types (NULL type).
WITH rows AS (
    SELECT *, CASE WHEN purpose IN ('venda', 'venda-e-locacao') THEN 'venda'
                   WHEN purpose = 'locacao' THEN 'locacao' END AS market
    FROM properties
    WHERE neighborhood IS NOT NULL AND purpose IN ('venda', 'venda-e-locacao', 'locacao')
), expanded AS (
    SELECT *, property_type AS market_type FROM rows WHERE property_type IS NOT NULL
    UNION ALL
    SELECT *, NULL AS market_type FROM rows
), stats AS (
    SELECT municipality_id, market, market_type, neighborhood,
    COUNT(*) AS total,
    COUNT(price_per_m2) FILTER (WHERE price_per_m2 BETWEEN 10 AND 20000) AS n_com_m2,
    ROUND(CAST(quantile_cont(price_per_m2, 0.5) FILTER (WHERE price_per_m2 BETWEEN 10 AND 20000) AS DECIMAL(28,10)), 2)::DOUBLE AS median_pm2,
    ROUND(CAST(AVG(price_per_m2) FILTER (WHERE price_per_m2 BETWEEN 10 AND 20000) AS DECIMAL(28,10)), 2)::DOUBLE AS mean_pm2,
    ROUND(CAST(MIN(price_per_m2) FILTER (WHERE price_per_m2 BETWEEN 10 AND 20000) AS DECIMAL(28,10)), 2)::DOUBLE AS min_pm2,
    ROUND(CAST(MAX(price_per_m2) FILTER (WHERE price_per_m2 BETWEEN 10 AND 20000) AS DECIMAL(28,10)), 2)::DOUBLE AS max_pm2,
    ROUND(CAST(quantile_cont(area_m2, 0.5) AS DECIMAL(28,10)), 2)::DOUBLE AS median_area,
    ROUND(CAST(AVG(latitude) AS DECIMAL(28,10)), 6)::DOUBLE AS avg_lat,
    ROUND(CAST(AVG(longitude) AS DECIMAL(28,10)), 6)::DOUBLE AS avg_lng
    FROM expanded
    GROUP BY municipality_id, market, market_type, neighborhood
)
SELECT municipality_id, market AS purpose, market_type AS property_type, neighborhood,
       CAST(row_number() OVER (PARTITION BY municipality_id, market, market_type ORDER BY total DESC, neighborhood ASC) AS INTEGER) AS rank,
       total, n_com_m2, median_pm2, mean_pm2, min_pm2, max_pm2, median_area, avg_lat, avg_lng
FROM stats
