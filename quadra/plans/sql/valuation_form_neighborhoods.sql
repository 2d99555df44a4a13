-- Per town and type, and for all types (NULL type), the three sale neighborhoods with most listings.
WITH rows AS (
    SELECT municipality_id, property_type, neighborhood FROM properties
    WHERE purpose IN ('venda', 'venda-e-locacao') AND neighborhood IS NOT NULL
), expanded AS (
    SELECT municipality_id, property_type, neighborhood FROM rows WHERE property_type IS NOT NULL
    UNION ALL
    SELECT municipality_id, NULL AS property_type, neighborhood FROM rows
), counts AS (
    SELECT municipality_id, property_type, neighborhood, COUNT(*) AS listings
    FROM expanded GROUP BY municipality_id, property_type, neighborhood
)
SELECT municipality_id, property_type, rank, neighborhood, listings FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY municipality_id, property_type
                                      ORDER BY listings DESC, neighborhood ASC) AS INTEGER) AS rank
    FROM counts
) WHERE rank <= 3
