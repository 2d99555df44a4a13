-- Every municipality with its served property count and distinct neighborhoods.
SELECT m.id, m.name, m.state, m.region, m.slug, m.landmark_name, m.landmark_lat, m.landmark_lng,
       COUNT(p.id) AS property_count,
       COUNT(DISTINCT p.neighborhood) AS neighborhood_count
FROM municipalities m
LEFT JOIN properties p ON p.municipality_id = m.id
GROUP BY m.id, m.name, m.state, m.region, m.slug, m.landmark_name, m.landmark_lat, m.landmark_lng
ORDER BY m.name, m.id
