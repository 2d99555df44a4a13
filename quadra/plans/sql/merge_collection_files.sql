-- Every extraction-file row plus the first link-file row of each URL it lacks.
WITH first_link AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq) AS rn FROM link_log)
    WHERE rn = 1 AND url NOT IN (SELECT url FROM extraction_log)
)
SELECT NULL::DATE AS collected_on, extracted_at, http_status, id, latitude, NULL::VARCHAR AS listing_ref,
       longitude, seq, source, status, url
FROM extraction_log
UNION ALL
SELECT collected_on, NULL::TIMESTAMP, NULL::INTEGER, NULL::BIGINT, NULL::DOUBLE, listing_ref, NULL::DOUBLE,
       seq, source, status, url
FROM first_link
