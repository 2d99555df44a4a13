-- Ten newest sale listings per neighborhood with a sane or unknown price per m².
SELECT municipality_id, neighborhood, rank, id, external_id, property_type, price_brl, area_m2,
       price_per_m2, source_url, title, collected_at
FROM (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY municipality_id, neighborhood
        ORDER BY collected_at DESC NULLS FIRST, price_per_m2 DESC NULLS LAST, id ASC) AS INTEGER) AS rank
    FROM properties
    WHERE purpose IN ('venda', 'venda-e-locacao') AND neighborhood IS NOT NULL
      AND (price_per_m2 IS NULL OR price_per_m2 BETWEEN 10 AND 20000)
) WHERE rank <= 10
