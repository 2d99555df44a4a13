-- Outliers per town and property type.
SELECT municipality_id, property_type, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE price_per_m2 < 10) AS too_low,
       COUNT(*) FILTER (WHERE price_per_m2 > 20000) AS too_high,
       COUNT(*) FILTER (WHERE price_per_m2 IS NULL) AS nulls
FROM properties GROUP BY municipality_id, property_type
