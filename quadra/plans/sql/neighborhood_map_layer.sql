-- Map markers of the premium sale report: price class by the town's price range, size by count.
WITH stats AS (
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
), kept AS (
    SELECT *, MIN(median_pm2) OVER (PARTITION BY municipality_id) AS lo,
              MAX(median_pm2) OVER (PARTITION BY municipality_id) AS hi,
              GREATEST(MAX(total) OVER (PARTITION BY municipality_id), 1) AS max_total
    FROM stats WHERE avg_lat IS NOT NULL AND avg_lng IS NOT NULL
)
SELECT municipality_id, neighborhood, avg_lat, avg_lng, median_pm2, total,
       CASE WHEN median_pm2 IS NULL OR hi = lo THEN NULL
            ELSE CAST(LEAST(3, FLOOR(4.0 * (median_pm2 - lo) / (hi - lo))) AS INTEGER) END AS price_class,
       6 + 10 * SQRT(total / max_total) AS marker_size
FROM kept
