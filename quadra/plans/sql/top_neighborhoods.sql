-- The three sale neighborhoods with most listings per town.
SELECT municipality_id, neighborhood, rank, total FROM (
    SELECT municipality_id, neighborhood, COUNT(*) AS total,
           CAST(row_number() OVER (PARTITION BY municipality_id ORDER BY COUNT(*) DESC, neighborhood ASC) AS INTEGER) AS rank
    FROM properties
    WHERE purpose IN ('venda', 'venda-e-locacao') AND neighborhood IS NOT NULL
    GROUP BY municipality_id, neighborhood
) WHERE rank <= 3
