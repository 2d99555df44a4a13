"""Loading collected listings into the served properties.

The merge refreshes rows whose URL has a newer snapshot and adds URLs not served yet.
New rows get dense ids above all others: rows are numbered within hash buckets, and a
running total over the buckets' sizes gives each bucket its first number, so neither
the rows nor their order ever meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadra.operators.updates import keyed_update, latest_per_key
from quadra.sources.files import stored

REFRESHED = ["municipality_id", "property_type", "purpose", "neighborhood", "price_brl", "area_m2", "price_per_m2", "title", "collected_at"]
LOCATION = ["latitude", "longitude", "distance_to_landmark_m"]
ID_BUCKETS = 4096


def newest_snapshots(geocoded: DataFrame) -> DataFrame:
    """Per non-empty URL, the row with the latest ``collected_at`` (NULL is oldest), then the greatest id."""
    fields = ["id", *(c for c in REFRESHED if c != "collected_at"), *LOCATION]
    return latest_per_key(geocoded.filter(F.col("source_url") != ""), "source_url", "collected_at", ["collected_at", *fields])


def numbered(rows: DataFrame, by: str, first: int | Column, out: str = "id", buckets: int = ID_BUCKETS) -> DataFrame:
    """``rows`` with consecutive numbers from ``first`` in column ``out``; ``by`` is unique and decides them."""
    placed = rows.withColumn("_bucket", F.pmod(F.xxhash64(by), F.lit(buckets)))
    sizes = placed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket, so this window stays small whatever the table's size.
    before = F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_size")
    starts = F.broadcast(sizes.select("_bucket", before.alias("_before")))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(by))
    return placed.join(starts, "_bucket").withColumn(out, F.lit(first) + F.col("_before") + within - 1).drop("_bucket", "_before")


def load_listings(properties: DataFrame, geocoded: DataFrame) -> DataFrame:
    """The served properties brought up to date with geocoded listings, with ``change``:
    ``refreshed``, ``added`` or ``unchanged``.

    A property is refreshed when its URL's newest snapshot was collected later than the
    property (NULL is oldest); its point only changes where the snapshot has one. Loading
    the same listings again changes nothing.
    """
    # Refreshed, added and counted rows all come from these, so listings are geocoded once.
    newest = stored(newest_snapshots(geocoded), "newest_snapshots")
    renamed = newest.select([F.col(c).alias(f"_new_{c}") for c in newest.columns])
    located = F.col("_new_latitude").isNotNull()
    assignments = {c: F.col(f"_new_{c}") for c in REFRESHED} | {c: F.when(located, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in LOCATION}
    later = F.col("_new_collected_at").isNotNull() & (F.col("collected_at").isNull() | (F.col("_new_collected_at") > F.col("collected_at")))
    kept = keyed_update(properties, renamed, "source_url", "_new_source_url", assignments, applies=later)
    kept = kept.withColumn("change", F.when(F.col("_updated"), "refreshed").otherwise("unchanged")).drop("_updated")

    unserved = newest.drop("id").join(properties.select("source_url"), "source_url", "left_anti")
    last_id = properties.agg(F.coalesce(F.max("id"), F.lit(0)).alias("last")).first()["last"]
    added = numbered(unserved, "source_url", last_id + 1).withColumn("external_id", F.lit(None).cast("string"))
    return kept.unionByName(added.select(*properties.columns, F.lit("added").alias("change")))
