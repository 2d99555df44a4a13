-- Successful extraction points (greatest seq per URL) and landmark distances written onto every row of the URL.
WITH upd AS (
    SELECT url, latitude, longitude FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq DESC) AS rn FROM extraction_log
        WHERE status = 'ok' AND latitude IS NOT NULL AND longitude IS NOT NULL AND url <> ''
    ) WHERE rn = 1
), joined AS (
    SELECT t.*, u.url AS u_url, u.latitude AS u_lat, u.longitude AS u_lng,
           sqrt(sin(radians(m.landmark_lat - u.latitude) / 2) * sin(radians(m.landmark_lat - u.latitude) / 2)
                + cos(radians(u.latitude)) * cos(radians(m.landmark_lat))
                  * sin(radians(m.landmark_lng - u.longitude) / 2) * sin(radians(m.landmark_lng - u.longitude) / 2)) AS h
    FROM listings t
    LEFT JOIN upd u ON u.url = t.source_url
    LEFT JOIN municipalities m ON m.id = t.municipality_id
)
SELECT id, municipality_id, property_type, purpose, neighborhood_original, neighborhood_raw, price_brl, area_m2, price_per_m2, bedrooms, source, source_url, collected_at, title,
       CASE WHEN u_url IS NOT NULL THEN u_lat ELSE latitude END AS latitude,
       CASE WHEN u_url IS NOT NULL THEN u_lng ELSE longitude END AS longitude,
       CASE WHEN u_url IS NOT NULL THEN CAST(round_even(2 * 6371000 * asin(CASE WHEN h > 1.0 THEN 1.0 ELSE h END), 0) AS BIGINT)
            ELSE distance_to_landmark_m END AS distance_to_landmark_m
FROM joined
