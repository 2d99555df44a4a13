-- Served properties with a price per m² outside the sane band.
SELECT id, municipality_id, neighborhood, property_type, purpose, price_brl, area_m2, price_per_m2, source_url,
       CASE WHEN price_per_m2 < 10 THEN 'too_low' ELSE 'too_high' END AS kind
FROM properties WHERE price_per_m2 < 10 OR price_per_m2 > 20000
