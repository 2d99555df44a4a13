-- Neighborhood explorer report: ranked statistics with nested newest comparables.
WITH rows AS (
    SELECT * FROM properties WHERE purpose IN ('venda', 'venda-e-locacao') AND neighborhood IS NOT NULL
), stats AS (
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
    FROM rows GROUP BY municipality_id, neighborhood
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY municipality_id ORDER BY total DESC, neighborhood ASC) AS INTEGER) AS rank,
           COUNT(*) OVER (PARTITION BY municipality_id) AS neighborhoods_total
    FROM stats
), kept AS (
    SELECT * FROM ranked WHERE rank <= 3
), comps AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY municipality_id, neighborhood
        ORDER BY collected_at DESC NULLS FIRST, price_per_m2 DESC NULLS LAST, id ASC) AS INTEGER) AS crank
    FROM rows WHERE price_per_m2 IS NULL OR price_per_m2 BETWEEN 10 AND 20000
), nested AS (
    SELECT municipality_id, neighborhood,
           list(struct_pack(rank := crank, id := id, external_id := external_id, property_type := property_type,
                            price_brl := price_brl, area_m2 := area_m2, price_per_m2 := price_per_m2,
                            source_url := source_url, title := title, collected_at := collected_at)
                ORDER BY crank) AS comparables
    FROM comps WHERE crank <= 3 GROUP BY municipality_id, neighborhood
)
SELECT k.municipality_id, k.neighborhood, k.rank, k.total, k.n_com_m2, k.median_pm2, k.mean_pm2, k.min_pm2,
       k.max_pm2, k.median_area, k.avg_lat, k.avg_lng, k.n_com_m2 < 3 AS small_sample, k.neighborhoods_total,
       TRUE AS limited, COALESCE(n.comparables, []) AS comparables
FROM kept k LEFT JOIN nested n ON n.municipality_id = k.municipality_id AND n.neighborhood = k.neighborhood
