-- Sale price-per-m² statistics per town and neighborhood.
SELECT municipality_id, neighborhood,
    COUNT(*) AS total,
    COUNT(price_per_m2) FILTER (WHERE price_per_m2 BETWEEN 10 AND 20000) AS n_com_m2,
    ROUND(CAST(quantile_cont(price_per_m2, 0.5) FILTER (WHERE price_per_m2 BETWEEN 10 AND 20000) AS DECIMAL(28,10)), 2)::DOUBLE AS median_pm2,
    ROUND(CAST(AVG(price_per_m2) FILTER (WHERE price_per_m2 BETWEEN 10 AND 20000) AS DECIMAL(28,10)), 2)::DOUBLE AS mean_pm2,
    ROUND(CAST(MIN(price_per_m2) FILTER (WHERE price_per_m2 BETWEEN 10 AND 20000) AS DECIMAL(28,10)), 2)::DOUBLE AS min_pm2,
    ROUND(CAST(MAX(price_per_m2) FILTER (WHERE price_per_m2 BETWEEN 10 AND 20000) AS DECIMAL(28,10)), 2)::DOUBLE AS max_pm2,
    ROUND(CAST(quantile_cont(area_m2, 0.5) AS DECIMAL(28,10)), 2)::DOUBLE AS median_area,
    ROUND(CAST(AVG(latitude) AS DECIMAL(28,10)), 6)::DOUBLE AS avg_lat,
    ROUND(CAST(AVG(longitude) AS DECIMAL(28,10)), 6)::DOUBLE AS avg_lng
FROM properties
WHERE purpose IN ('venda', 'venda-e-locacao') AND neighborhood IS NOT NULL
GROUP BY municipality_id, neighborhood
