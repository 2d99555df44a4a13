-- Current extraction outcome per URL: its last non-error row, else its last error.
SELECT url, seq, id, source, latitude, longitude, status, http_status, extracted_at, runs FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY (status <> 'erro') DESC, seq DESC) AS rn,
           COUNT(*) OVER (PARTITION BY url) AS runs
    FROM extraction_log
) WHERE rn = 1
