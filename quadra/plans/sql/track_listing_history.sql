WITH collected AS (
    SELECT *, price_brl IS NOT NULL AND coalesce(price_per_m2 BETWEEN 10 AND 20000, false) AS priced
    FROM listings
    WHERE source_url <> '' AND collected_at IS NOT NULL
),
moves AS (
    SELECT *, lag(price_brl) OVER (PARTITION BY source_url ORDER BY collected_at, id) AS price_before
    FROM collected
    WHERE priced
),
prices AS (
    SELECT source_url,
           first(price_brl ORDER BY collected_at, id) AS first_price,
           last(price_brl ORDER BY collected_at, id) AS last_price,
           count(*) FILTER (price_brl < price_before) AS price_cuts,
           count(*) FILTER (price_brl > price_before) AS price_rises
    FROM moves
    GROUP BY source_url
),
urls AS (
    SELECT source_url,
           last(municipality_id ORDER BY collected_at, id) AS municipality_id,
           last(property_type ORDER BY collected_at, id) AS property_type,
           last(purpose ORDER BY collected_at, id) AS purpose,
           min(collected_at) AS first_seen,
           max(collected_at) AS last_seen,
           count(DISTINCT collected_at) AS snapshots
    FROM collected
    GROUP BY source_url
)
SELECT source_url, municipality_id, property_type, purpose, first_seen, last_seen,
       date_diff('day', first_seen::date, last_seen::date) AS days_listed,
       snapshots, first_price, last_price,
       coalesce(price_cuts, 0) AS price_cuts, coalesce(price_rises, 0) AS price_rises,
       CASE WHEN first_price <> 0 THEN 100 * (last_price - first_price) / first_price END AS change_pct
FROM urls LEFT JOIN prices USING (source_url)
