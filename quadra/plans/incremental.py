"""Incremental jobs run to completion over the tables of a folder.

Each job streams one input table through its Structured Streaming query
(``availableNow`` trigger: everything present, then stop) with a checkpoint
on shared storage, and returns the resulting table. Given the same ``out_dir``
again, a job resumes from its checkpoint and only reads files it has not seen.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quadra.operators import pages as X
from quadra.sources import files
from quadra.sources.tables import Tables
from quadra.streaming import incremental as S
from quadra.streaming.market import CurrentMarket


def _dirs(spark: SparkSession, job: str, out_dir: str | None) -> tuple[str, str]:
    out = out_dir or files.new_output_dir(spark, job)
    return os.path.join(out, "table"), os.path.join(out, "checkpoint")


def incremental_link_registration(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register every URL of the link log once, keeping its smallest-seq row."""
    table, checkpoint = _dirs(spark, "incremental_link_registration", out_dir)
    S.register_links_incrementally(spark, f"{base_dir}/link_log.parquet", table, checkpoint).awaitTermination()
    return S.registered_links(spark, table).read().select("url", "first_seq", "source", "listing_ref", "status", "collected_on", "rows")


def incremental_coordinate_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert successful extraction points onto the served properties.

    The served table is published anew after each batch, in the folder ``served`` beside
    the job's table; the returned rows also hold properties added since.
    """
    table, checkpoint = _dirs(spark, "incremental_coordinate_upsert", out_dir)
    t = Tables(spark, base_dir)

    def served() -> DataFrame:
        return S.served_properties(spark, table, t.properties, t.municipalities)

    def publish(batch_id: int) -> None:
        files.publish_version(served(), os.path.join(os.path.dirname(table), "served"), batch_id)

    S.upsert_coordinates_incrementally(spark, f"{base_dir}/extraction_log.parquet", table, checkpoint, after_batch=publish).awaitTermination()
    return served()


def incremental_page_extraction(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify listing URLs as their detail pages arrive; the returned table holds
    those that are pending now and those that earlier runs finished."""
    t = Tables(spark, base_dir)
    table, checkpoint = _dirs(spark, "incremental_page_extraction", out_dir)
    S.extract_pages_incrementally(spark, f"{base_dir}/fetched_pages.parquet", table, checkpoint).awaitTermination()
    pending = X.pending_urls(X.extraction_targets(t.listings, t.agencies), t.extraction_log)
    return S.extraction_table(spark, table, pending, X.done_rows(t.extraction_log))


def current_market_prices(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Price per m² of every neighborhood over the offers now on the market, each counted once."""
    tables, checkpoint = _dirs(spark, "current_market_prices", out_dir)
    market = CurrentMarket(spark, tables, Tables(spark, base_dir).municipalities)
    market.follow(f"{base_dir}/listings.parquet", f"{base_dir}/fetched_pages.parquet", checkpoint).awaitTermination()
    return market.statistics()
