-- Served rows of town 1, houses, for sale, with a sane or unknown price per m².
SELECT * FROM properties
WHERE municipality_id = 1 AND property_type = 'casa' AND purpose IN ('venda', 'venda-e-locacao')
  AND (price_per_m2 IS NULL OR price_per_m2 BETWEEN 10 AND 20000)
