-- Coverage report per town.
SELECT municipality_id,
       COUNT(*) AS total,
       COUNT(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS with_coordinates,
       CAST(CASE WHEN COUNT(*) = 0 THEN 0 ELSE floor(100.0 * COUNT(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) / COUNT(*)) END AS INTEGER) AS pct_coordinates,
       COUNT(*) FILTER (WHERE neighborhood IS NOT NULL) AS with_neighborhood,
       CAST(CASE WHEN COUNT(*) = 0 THEN 0 ELSE floor(100.0 * COUNT(*) FILTER (WHERE neighborhood IS NOT NULL) / COUNT(*)) END AS INTEGER) AS pct_neighborhood,
       COUNT(*) FILTER (WHERE price_per_m2 BETWEEN 10 AND 20000) AS sane_price,
       CAST(CASE WHEN COUNT(*) = 0 THEN 0 ELSE floor(100.0 * COUNT(*) FILTER (WHERE price_per_m2 BETWEEN 10 AND 20000) / COUNT(*)) END AS INTEGER) AS pct_sane_price,
       COUNT(*) FILTER (WHERE distance_to_landmark_m IS NOT NULL) AS with_distance,
       CAST(CASE WHEN COUNT(*) = 0 THEN 0 ELSE floor(100.0 * COUNT(*) FILTER (WHERE distance_to_landmark_m IS NOT NULL) / COUNT(*)) END AS INTEGER) AS pct_distance,
       COUNT(DISTINCT neighborhood) AS distinct_neighborhoods
FROM properties GROUP BY municipality_id
