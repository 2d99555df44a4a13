SELECT min(id) AS first_id, source_url, source, municipality_id, collected_at,
       count(*) - 1 AS repeats, list_sort(list(id))[2:] AS repeat_ids
FROM listings
GROUP BY municipality_id, property_type, purpose, neighborhood_original, neighborhood_raw, price_brl, area_m2,
         price_per_m2, bedrooms, source, source_url, collected_at, title, latitude, longitude, distance_to_landmark_m
HAVING count(*) > 1
