"""Jobs over the collections of raw listings: repeats, price moves and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadra.operators import history as H
from quadra.operators import offers as O
from quadra.operators import survival
from quadra.sources.tables import Tables


def duplicate_listing_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing rows that repeat another row under a new id."""
    return H.duplicate_snapshots(Tables(spark, base_dir).listings)


def track_listing_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each listing URL was collected and how its asking price moved."""
    return H.listing_history(Tables(spark, base_dir).listings)


def neighborhood_price_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price per m² of every neighborhood by collection month, for sale and for rent."""
    t = Tables(spark, base_dir)
    return H.price_trend(t.listings, t.municipalities)


def match_cross_agency_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of current offers by different agencies that seem to be one property."""
    return O.cross_agency_matches(Tables(spark, base_dir).listings)


def time_on_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long offers for sale and for rent stay on the market in each town."""
    t = Tables(spark, base_dir)
    return survival.time_on_market(survival.offer_durations(t.listings, t.fetched_pages, t.extraction_log))
