"""Geocoding jobs over raw listings: keys, repaired and imputed points, checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.config import CHECK_NO
from quadra.operators import geocode as G
from quadra.operators import nearest_names, similar_names
from quadra.sources import files
from quadra.sources.tables import GEOCODED, LISTINGS, Tables

log = logging.getLogger(__name__)

# Column names of the geocoded exchange file, in the order of the geocoded table.
GEOCODED_CSV_HEADER = [
    "id", "tipo", "finalidade", "bairro_original", "bairro_norm", "bairro_key", "preco", "area", "preco_m2",
    "quartos", "fonte", "url", "data_coleta", "titulo", "lat", "lng", "precision_level",
    "dist_bairro_centroide_m", "bairro_confere", "dist_parque_m", "municipality_id",
]
_CSV_ORDER = [
    "id", "property_type", "purpose", "neighborhood_original", "neighborhood_raw", "neighborhood", "price_brl",
    "area_m2", "price_per_m2", "bedrooms", "source", "source_url", "collected_at", "title", "latitude", "longitude",
    "precision_level", "distance_to_centroid_m", "neighborhood_check", "distance_to_landmark_m", "municipality_id",
]


def normalize_neighborhood_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned neighborhood key of every listing."""
    t = Tables(spark, base_dir)
    return G.add_neighborhood_key(t.listings, t.municipalities).select(
        "id", "municipality_id", "neighborhood_raw", "neighborhood"
    )


def neighborhood_key_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """How raw spellings merge into keys, per town."""
    t = Tables(spark, base_dir)
    return G.neighborhood_key_map(t.listings, t.municipalities)


def repair_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repaired stored coordinates of every listing."""
    return G.repair_coordinates(Tables(spark, base_dir).listings)


def landmark_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance from each listing's repaired point to its town's landmark."""
    t = Tables(spark, base_dir)
    return G.landmark_distances(t.listings, t.municipalities)


def neighborhood_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median point of each neighborhood key."""
    t = Tables(spark, base_dir)
    return G.neighborhood_centroids(G.keyed_points(t.listings, t.municipalities))


def impute_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final point and precision level of every listing."""
    t = Tables(spark, base_dir)
    keyed = G.keyed_points(t.listings, t.municipalities)
    return G.impute(keyed, G.neighborhood_centroids(keyed)).select(
        "id", F.col("final_lat").alias("latitude"), F.col("final_lng").alias("longitude"), "precision_level"
    )


def validate_neighborhoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leave-one-out check of every listing against its key's other listings."""
    t = Tables(spark, base_dir)
    checked = G.with_neighborhood_check(G.keyed_points(t.listings, t.municipalities))
    return checked.select(
        "id", "neighborhood", "distance_to_centroid_m",
        G.check_label(F.col("distance_to_centroid_m")).alias("neighborhood_check"),
    )


def neighborhood_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Located listings more than the threshold away from their key's other listings."""
    t = Tables(spark, base_dir)
    checked = G.with_neighborhood_check(G.keyed_points(t.listings, t.municipalities))
    return checked.filter(G.check_label(F.col("distance_to_centroid_m")) == CHECK_NO).select(
        "id", "municipality_id", "neighborhood", "source_url",
        F.col("own_lat").alias("latitude"), F.col("own_lng").alias("longitude"), "distance_to_centroid_m",
    )


def geocoded(spark: SparkSession, base_dir: str) -> DataFrame:
    """The geocoded listings table, computed without writing it."""
    t = Tables(spark, base_dir)
    return G.geocode_listings(t.listings, t.municipalities)


def publish_geocoded_csv(table: DataFrame, folder: str) -> str:
    """Write the exchange file as the current version in ``folder`` and return its path."""
    path = files.new_version_path(folder)
    files.write_csv(table.select(*_CSV_ORDER), path, sep=";", header=GEOCODED_CSV_HEADER)
    return files.record_version(table.sparkSession, folder, path)


def write_geocoded(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> dict:
    """Run geocoding and replace the current table and its CSV exchange copy in ``out_dir``.

    Returns the paths written and the per-level summary as a dict.
    """
    out_dir = out_dir or files.published_dir(spark, "geocoded")
    table_path = files.publish_version(geocoded(spark, base_dir), f"{out_dir}/table")
    table = files.read_table_version(spark, table_path, GEOCODED)
    csv_path = publish_geocoded_csv(table, f"{out_dir}/exchange_csv")
    summary = G.geocode_summary(table).first().asDict()
    log.info("geocoding summary: %s", summary)
    return {"table": table_path, "csv": csv_path, "summary": summary}


def geocode_listings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Geocode every listing, replace the current table and its exchange copy, and
    return the new table."""
    written = write_geocoded(spark, base_dir, out_dir)
    return files.read_table_version(spark, written["table"], GEOCODED)


def geocode_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row summary of a geocoding run."""
    return G.geocode_summary(geocoded(spark, base_dir))


def geocode_summary_by_town(spark: SparkSession, base_dir: str) -> DataFrame:
    """The geocoding summary per municipality."""
    return G.geocode_summary_by_town(geocoded(spark, base_dir))


def read_geocoded_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a geocoded exchange file back with the geocoded table's names and types."""
    csv_schema = [GEOCODED[c] for c in _CSV_ORDER]
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(h, f.dataType, True) for h, f in zip(GEOCODED_CSV_HEADER, csv_schema)])
    raw = files.read_csv(spark, path, schema, sep=";")
    renamed = raw.toDF(*_CSV_ORDER)
    return renamed.select([F.col(f.name) for f in GEOCODED.fields])


def export_geocoded_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the geocoded exchange file and return it read back with the declared schema."""
    folder = f"{out_dir or files.published_dir(spark, 'geocoded')}/exchange_csv"
    return read_geocoded_csv(spark, publish_geocoded_csv(geocoded(spark, base_dir), folder))


def backfill_centroid_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store centroids on listings without a usable point, write the new version,
    log the coverage counts and return the written table."""
    t = Tables(spark, base_dir)
    filled = G.backfill_coordinates(t.listings, t.municipalities)
    out_dir = files.new_output_dir(spark, "backfill_centroid_coordinates")
    path = files.write_table_version(filled, f"{out_dir}/table")
    from pyspark.sql import types as T

    schema = T.StructType(LISTINGS.fields + [T.StructField("precision_level", T.StringType(), True)])
    table = files.read_table_version(spark, path, schema)
    counts = table.agg(
        F.count_if(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("with_coordinates"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("without_coordinates"),
    ).first()
    log.info("backfill: %d rows with coordinates, %d without", counts[0], counts[1])
    return table


def suggest_neighborhood_merges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighborhood keys that look like misspellings of a more common one of their town."""
    t = Tables(spark, base_dir)
    return similar_names.suggest_merges(t.listings, t.municipalities)


def infer_missing_neighborhoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """The neighborhood of the closest listing for those that show only a street address."""
    t = Tables(spark, base_dir)
    return nearest_names.infer_neighborhoods(t.listings, t.municipalities)
