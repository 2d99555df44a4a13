"""quadra: real-estate listing analytics as Spark DataFrame jobs.

The package turns scraped listing snapshots, fetched agency pages and served
properties into cleaned neighborhood keys, repaired and imputed coordinates,
price-per-m² reports and valuations. Every operator is a ``DataFrame ->
DataFrame`` function that works on all municipalities at once.

Layout:

- ``sources``   table readers with declared schemas, CSV exchange files, table versions
- ``functions`` column expressions (neighborhood keys, haversine, coordinate repair, HTML)
- ``operators`` relational building blocks (filters, aggregates, windows, joins)
- ``plans``     end-to-end jobs over a folder of tables, one function per report
- ``streaming`` Structured Streaming versions of the incremental jobs
"""

from quadra.config import Params, DEFAULT_PARAMS

__all__ = ["Params", "DEFAULT_PARAMS"]
