-- Served properties with a stored price per m² in the sane band.
SELECT * FROM properties WHERE price_per_m2 BETWEEN 10 AND 20000 AND NOT isnan(price_per_m2)
