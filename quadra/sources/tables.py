"""Declared schemas of the input tables and a reader that enforces them.

Every job reads its inputs through :func:`read_table`, which selects only the
declared columns with the declared types. Catalyst prunes the columns a job
does not use and pushes its filters down to the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _I, _L, _D, _B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
_TS, _DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MUNICIPALITIES = _schema(
    ("id", _I), ("name", _S), ("state", _S), ("region", _S), ("slug", _S),
    ("landmark_name", _S), ("landmark_lat", _D), ("landmark_lng", _D),
)

AGENCIES = _schema(
    ("source", _S), ("name", _S), ("municipality_id", _I), ("source_order", _I), ("has_map", _B),
    ("index_urls", T.ArrayType(_S)), ("link_patterns", T.ArrayType(_S)),
)

LISTINGS = _schema(
    ("id", _L), ("municipality_id", _I), ("property_type", _S), ("purpose", _S),
    ("neighborhood_original", _S), ("neighborhood_raw", _S), ("price_brl", _D), ("area_m2", _D),
    ("price_per_m2", _D), ("bedrooms", _I), ("source", _S), ("source_url", _S),
    ("collected_at", _TS), ("title", _S), ("latitude", _D), ("longitude", _D),
    ("distance_to_landmark_m", _L),
)

PROPERTIES = _schema(
    ("id", _L), ("external_id", _S), ("municipality_id", _I), ("property_type", _S), ("purpose", _S),
    ("neighborhood", _S), ("price_brl", _D), ("area_m2", _D), ("price_per_m2", _D),
    ("source_url", _S), ("title", _S), ("collected_at", _TS), ("latitude", _D), ("longitude", _D),
    ("distance_to_landmark_m", _L),
)

FETCHED_PAGES = _schema(
    ("page_id", _L), ("url", _S), ("source", _S), ("html", _S), ("http_status", _I), ("fetched_at", _TS),
)

EXTRACTION_LOG = _schema(
    ("seq", _L), ("id", _L), ("source", _S), ("url", _S), ("latitude", _D), ("longitude", _D),
    ("status", _S), ("http_status", _I), ("extracted_at", _TS),
)

LINK_LOG = _schema(
    ("seq", _L), ("url", _S), ("source", _S), ("listing_ref", _S), ("status", _S), ("collected_on", _DT),
)

VALUATION_REQUESTS = _schema(
    ("request_id", _L), ("municipality_id", _I), ("property_type", _S), ("neighborhood", _S),
    ("area_m2", _D), ("tier", _S), ("requested_at", _TS),
)

# Extraction stage file: one row per processed listing URL.
EXTRACTIONS = _schema(
    ("id", _L), ("source", _S), ("url", _S), ("latitude", _D), ("longitude", _D),
    ("status", _S), ("http_status", _I),
)

# Discovered links, as registered for extraction.
LINKS = _schema(
    ("url", _S), ("source", _S), ("listing_ref", _S), ("status", _S), ("collected_on", _DT),
)

# Geocoded listings: the listing columns plus key, precision and check.
GEOCODED = T.StructType(
    LISTINGS.fields
    + [
        T.StructField("neighborhood", _S, True),
        T.StructField("precision_level", _S, True),
        T.StructField("distance_to_centroid_m", _L, True),
        T.StructField("neighborhood_check", _S, True),
    ]
)

SCHEMAS = {
    "municipalities": MUNICIPALITIES,
    "agencies": AGENCIES,
    "listings": LISTINGS,
    "properties": PROPERTIES,
    "fetched_pages": FETCHED_PAGES,
    "extraction_log": EXTRACTION_LOG,
    "link_log": LINK_LOG,
    "valuation_requests": VALUATION_REQUESTS,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return conform(spark.read.parquet(table_path(base_dir, name)), SCHEMAS[name])


class Tables:
    """Lazy accessors for the tables of one folder, so a job reads only what it uses."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a database table into table ``name``'s declared schema.

    With ``partition_column`` and bounds, Spark reads ``num_partitions`` ranges
    of that column in parallel instead of one connection reading everything.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions)))
    return conform(reader.load(), SCHEMAS[name])


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                     batch_size: int = 500, mode: str = "append") -> None:
    """Write ``df`` to a database table in batched inserts, one connection per partition."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()
