"""Jobs that update listings and served properties and publish new versions."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quadra.operators import geocode as G
from quadra.operators import loading as L
from quadra.operators import updates as U
from quadra.sources import files
from quadra.sources.tables import LISTINGS, PROPERTIES, Tables

log = logging.getLogger(__name__)


def counted(df: DataFrame, **conditions: Column) -> tuple[DataFrame, Observation]:
    """``df``, and how many of its rows meet each condition, counted while ``df`` is written."""
    counts = Observation()
    return df.observe(counts, *[F.count_if(c).alias(name) for name, c in conditions.items()]), counts


def applied(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return U.apply_coordinates(t.listings, t.extraction_log, t.municipalities)


def apply_extracted_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply successful extractions to every snapshot of their URL, write the
    updated listings to a new location, log the audit and return the new version."""
    out_dir = files.new_output_dir(spark, "apply_extracted_coordinates")
    no_point = F.col("latitude").isNull() | F.col("longitude").isNull()
    data, counts = counted(applied(spark, base_dir), rows_updated=F.col("_updated"), rows_with_coordinates=~no_point, rows_without_coordinates=no_point)
    path = files.write_table_version(data.drop("_updated"), f"{out_dir}/table")
    log.info("apply coordinates: %s", counts.get)
    return files.read_table_version(spark, path, LISTINGS)


def update_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit figures of applying extracted coordinates to listings."""
    t = Tables(spark, base_dir)
    return U.update_audit(t.listings, t.extraction_log, U.apply_coordinates(t.listings, t.extraction_log, t.municipalities))


def publish_listings_by_town(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the updated listings as a new table version partitioned by
    municipality and return it read back."""
    out_dir = files.new_output_dir(spark, "publish_listings_by_town")
    data = applied(spark, base_dir).drop("_updated")
    path = files.write_table_version(data, f"{out_dir}/table", partition_by="municipality_id")
    return files.read_table_version(spark, path, LISTINGS)


def _geocoded_checkpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Geocoded listings with their lineage cut: they feed several joins."""
    files.shared_dir(spark)
    t = Tables(spark, base_dir)
    geocoded = G.geocode_listings(t.listings, t.municipalities)
    return geocoded.select("id", "source_url", "neighborhood", "latitude", "longitude", "distance_to_landmark_m").checkpoint()


def sync_property_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy geocoded points onto served properties, write the new version and
    return it read back."""
    t = Tables(spark, base_dir)
    synced, counts = counted(U.sync_coordinates(t.properties, _geocoded_checkpoint(spark, base_dir)), updated=F.col("_updated"))
    out_dir = files.new_output_dir(spark, "sync_property_coordinates")
    path = files.write_table_version(synced.drop("_updated"), f"{out_dir}/table")
    log.info("sync coordinates: %d properties updated", counts.get["updated"])
    return files.read_table_version(spark, path, PROPERTIES)


def sync_property_neighborhoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy neighborhood keys onto served properties, write the new version and
    return it read back."""
    t = Tables(spark, base_dir)
    synced = U.sync_neighborhoods(t.properties, _geocoded_checkpoint(spark, base_dir))
    out_dir = files.new_output_dir(spark, "sync_property_neighborhoods")
    path = files.write_table_version(synced.drop("_updated"), f"{out_dir}/table")
    table = files.read_table_version(spark, path, PROPERTIES)
    counts = table.agg(F.count_distinct("neighborhood"), F.count_if(F.col("neighborhood").isNull())).first()
    log.info("sync neighborhoods: %d distinct keys, %d NULL after the update", counts[0], counts[1])
    return table


def sync_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit figures of syncing geocoded points and keys to served properties."""
    t = Tables(spark, base_dir)
    return U.sync_audit(t.properties, _geocoded_checkpoint(spark, base_dir))


def load_collected_listings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh served properties from newer snapshots of their URL, add URLs not served
    yet, and publish the result as the current version in ``out_dir``."""
    t = Tables(spark, base_dir)
    loaded = L.load_listings(t.properties, G.geocode_listings(t.listings, t.municipalities))
    data, counts = counted(loaded, **{change: F.col("change") == change for change in ("refreshed", "added", "unchanged")})
    path = files.publish_version(data.select(*PROPERTIES.fieldNames()), out_dir or files.published_dir(spark, "properties"))
    log.info("load collected listings: %s", counts.get)
    return files.read_table_version(spark, path, PROPERTIES)
