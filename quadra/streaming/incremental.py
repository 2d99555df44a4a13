"""Incremental jobs on Structured Streaming.

Each job is a streaming aggregation keyed by URL whose running result lives in
Spark's checkpointed state store. Every micro-batch emits only the URLs it
changed (update mode), and ``foreachBatch`` merges them into the job's table
(:mod:`quadra.streaming.merged`); a replayed batch changes nothing. A restart
resumes from the checkpoint: source offsets and state are restored, so no update
is lost or applied twice.

The aggregates (smallest seq, greatest seq, first usable fetch) only move one
way, so the latest emitted row of a URL is its current value whatever the
arrival order of the input rows. What a job only looks up, such as the URLs that
still lack a point or the served properties, is joined when its table is read:
it may change between two runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadra.config import DEFAULT_PARAMS, STATUS_ERROR, STATUS_OK, Params
from quadra.operators import pages as X
from quadra.operators import updates as U
from quadra.sources.tables import EXTRACTION_LOG, FETCHED_PAGES, LINK_LOG, PROPERTIES
from quadra.streaming.merged import MergedTable


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream with a declared schema: a single file, or a
    folder whose part files arrive over time."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Spark takes a plain path for a folder; a pattern that only this path matches may also be a file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _run(changes: DataFrame, table: MergedTable, checkpoint_dir: str, available_now: bool = True,
         processing_time: str | None = None, after_batch: Callable[[int], None] | None = None):
    def take_over(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)
        if after_batch:
            after_batch(batch_id)

    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(take_over)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def _table(spark: SparkSession, table_dir: str, build: Callable[[DataFrame], DataFrame], source: T.StructType) -> MergedTable:
    """The table in ``table_dir`` that holds what ``build`` makes of a source table."""
    return MergedTable(spark, table_dir, ["url"], build(spark.createDataFrame([], source)).schema)


# --- link registration -------------------------------------------------------------------

def link_registration_changes(links: DataFrame) -> DataFrame:
    """Per URL: its smallest-seq row and the number of rows seen so far."""
    first = F.min(F.struct("seq", "source", "listing_ref", "status", "collected_on"))
    return links.groupBy("url").agg(first.alias("_f"), F.count(F.lit(1)).alias("rows")).select(
        "url", F.col("_f.seq").alias("first_seq"), F.col("_f.source").alias("source"),
        F.col("_f.listing_ref").alias("listing_ref"), F.col("_f.status").alias("status"),
        F.col("_f.collected_on").alias("collected_on"), "rows",
    )


def register_links_incrementally(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                                 max_files_per_trigger: int | None = None):
    """Start (and, with the default trigger, finish) the link registration stream."""
    stream = file_stream(spark, source, LINK_LOG, max_files_per_trigger)
    return _run(link_registration_changes(stream), registered_links(spark, table_dir), checkpoint_dir)


def registered_links(spark: SparkSession, table_dir: str) -> MergedTable:
    return _table(spark, table_dir, link_registration_changes, LINK_LOG)


# --- coordinate upserts -----------------------------------------------------------------------

def coordinate_upsert_changes(extractions: DataFrame) -> DataFrame:
    """Per URL: the greatest-seq successful extraction with both coordinates."""
    ok = extractions.filter(
        (F.col("status") == STATUS_OK) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("url").isNotNull() & (F.col("url") != "")
    )
    best = F.max(F.struct("seq", "latitude", "longitude"))
    return ok.groupBy("url").agg(best.alias("_b")).select(
        "url", F.col("_b.seq").alias("seq"), F.col("_b.latitude").alias("latitude"),
        F.col("_b.longitude").alias("longitude"),
    )


def extracted_points(spark: SparkSession, table_dir: str) -> MergedTable:
    return _table(spark, table_dir, coordinate_upsert_changes, EXTRACTION_LOG)


def upsert_coordinates_incrementally(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                                     max_files_per_trigger: int | None = None, after_batch: Callable[[int], None] | None = None):
    """Start the upsert stream; ``after_batch`` may publish what the new points change."""
    stream = file_stream(spark, source, EXTRACTION_LOG, max_files_per_trigger)
    return _run(coordinate_upsert_changes(stream), extracted_points(spark, table_dir), checkpoint_dir, after_batch=after_batch)


def served_properties(spark: SparkSession, table_dir: str, properties: DataFrame,
                      municipalities: DataFrame) -> DataFrame:
    """The served properties with every upserted point applied (one row per property)."""
    points = extracted_points(spark, table_dir).read().withColumn("status", F.lit(STATUS_OK))
    return U.apply_coordinates(properties, points, municipalities).select(*PROPERTIES.fieldNames())


# --- page extraction ------------------------------------------------------------------------

def page_extraction_changes(pages: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Per URL: the first usable fetch so far in (fetched_at, page_id) order, and the last fetch.

    Every page counts, also those of URLs that need no extraction yet: a listing that
    is added later finds the outcome of pages that arrived before it.
    """
    classified = X.with_classification(pages.select("url", "fetched_at", "page_id", "http_status", "html"), params)
    key = F.struct("fetched_at", "page_id", "status", "latitude", "longitude", "http_status")
    return classified.groupBy("url").agg(
        F.min(F.when(F.col("status") != STATUS_ERROR, key)).alias("first_usable"),
        F.max(key).alias("last_fetch"),
    )


def page_outcomes(spark: SparkSession, table_dir: str) -> MergedTable:
    return _table(spark, table_dir, page_extraction_changes, FETCHED_PAGES)


def extract_pages_incrementally(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                                max_files_per_trigger: int | None = None, params: Params = DEFAULT_PARAMS):
    stream = file_stream(spark, source, FETCHED_PAGES, max_files_per_trigger)
    return _run(page_extraction_changes(stream, params), page_outcomes(spark, table_dir), checkpoint_dir)


def extraction_table(spark: SparkSession, table_dir: str, pending: DataFrame, done: DataFrame) -> DataFrame:
    """Done rows plus one row per pending URL with a fetch: the first usable fetch,
    else the last one."""
    chosen = F.coalesce(F.col("first_usable"), F.col("last_fetch"))
    outcomes = page_outcomes(spark, table_dir).read().select(
        "url", chosen.status.alias("status"), chosen.latitude.alias("latitude"),
        chosen.longitude.alias("longitude"), chosen.http_status.alias("http_status"),
    )
    fresh = pending.join(outcomes, "url").select(*X.EXTRACTION_COLUMNS)
    return done.select(*X.EXTRACTION_COLUMNS).unionByName(fresh)
