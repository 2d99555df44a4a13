-- Listing URLs to fetch: NULL latitude, a URL and an agency whose pages carry maps.
SELECT source_url AS url, arg_min(id, id) AS id, arg_min(source, id) AS source
    FROM listings
    WHERE latitude IS NULL AND source_url IS NOT NULL AND source_url <> ''
      AND source IN (SELECT source FROM agencies WHERE has_map)
    GROUP BY source_url
