-- Number of served properties.
SELECT COUNT(*) AS total_properties FROM properties
