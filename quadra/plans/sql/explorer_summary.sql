-- Header figures of the free sale report per town.
WITH groups AS (
    SELECT municipality_id, neighborhood, COUNT(*) AS total,
           COUNT(price_per_m2) FILTER (WHERE price_per_m2 BETWEEN 10 AND 20000) AS n_com_m2
    FROM properties
    WHERE purpose IN ('venda', 'venda-e-locacao') AND neighborhood IS NOT NULL
    GROUP BY municipality_id, neighborhood
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY municipality_id ORDER BY total DESC, neighborhood ASC) AS rank
    FROM groups
)
SELECT municipality_id,
       COUNT(*) AS neighborhoods_total,
       COUNT(*) FILTER (WHERE rank <= 3) AS neighborhoods_returned,
       TRUE AS limited,
       COALESCE(SUM(total) FILTER (WHERE rank <= 3), 0)::BIGINT AS listings_returned,
       COUNT(*) FILTER (WHERE rank <= 3 AND n_com_m2 < 3) AS small_samples,
       CAST(3 AS INTEGER) AS comparables_per_neighborhood
FROM ranked
GROUP BY municipality_id
