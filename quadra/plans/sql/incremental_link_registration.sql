-- One row per link URL with its smallest-seq row and its number of rows.
SELECT url, seq AS first_seq, source, listing_ref, status, collected_on, rows FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq) AS rn, COUNT(*) OVER (PARTITION BY url) AS rows
    FROM link_log
) WHERE rn = 1
