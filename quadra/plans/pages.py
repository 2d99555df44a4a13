"""Coordinate extraction jobs over fetched detail pages and earlier extraction files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quadra.config import EXTRACTION_STATUSES
from quadra.operators import pages as X
from quadra.sources import files
from quadra.sources.tables import EXTRACTIONS, Tables

log = logging.getLogger(__name__)

# Column names of the extraction exchange file.
EXTRACTION_CSV_HEADER = ["id", "fonte", "url", "lat", "lng", "status", "http_status"]


def extract_map_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embedded map point of every fetched page with HTML."""
    return X.extract_map_coordinates(Tables(spark, base_dir).fetched_pages)


def classify_fetched_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extraction status of every fetch."""
    return X.classify_pages(Tables(spark, base_dir).fetched_pages)


def extraction_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing URLs whose coordinates must be fetched."""
    t = Tables(spark, base_dir)
    return X.extraction_targets(t.listings, t.agencies)


def pending_extraction_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target URLs with no finished extraction yet."""
    t = Tables(spark, base_dir)
    return X.pending_urls(X.extraction_targets(t.listings, t.agencies), t.extraction_log)


def extraction_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current extraction outcome of every URL across earlier runs."""
    return X.extraction_state(Tables(spark, base_dir).extraction_log)


def extracted(spark: SparkSession, base_dir: str) -> DataFrame:
    """The new extraction file contents, computed without writing them."""
    t = Tables(spark, base_dir)
    return X.extract_detail_coordinates(t.listings, t.agencies, t.fetched_pages, t.extraction_log)


def extract_detail_coordinates(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extract pending listing URLs and replace the extraction file (semicolon CSV with
    BOM) in ``out_dir``; the new file is returned as read back.

    A run that was stopped continues when the job is started again with the same
    ``out_dir``. Once it has finished, the next run builds on its file: URLs with an
    outcome other than an error are done.
    """
    t = Tables(spark, base_dir)
    folder = out_dir or files.new_output_dir(spark, "extract_detail_coordinates")
    last = files.current_version(spark, f"{folder}/extractions_csv")
    earlier = t.extraction_log
    if last:  # the log's own rows come first where both know a URL
        earlier = earlier.unionByName(read_extraction_csv(spark, last.path).withColumn("seq", F.lit(-1).cast("long")), allowMissingColumns=True)
    pending = X.pending_urls(X.extraction_targets(t.listings, t.agencies), earlier)
    classified = X.classify_and_save(pending, t.fetched_pages, f"{folder}/progress/after={last.published_at if last else 0}")
    new = pending.join(X.url_outcomes(classified), "url")

    counts = Observation()
    new = new.observe(counts, *[F.count_if(F.col("status") == s).alias(s) for s in EXTRACTION_STATUSES])
    path = files.new_version_path(f"{folder}/extractions_csv")
    files.write_csv(X.merge_extractions(earlier, new), path, sep=";", header=EXTRACTION_CSV_HEADER)
    log.info("extraction run: %s", counts.get)
    return read_extraction_csv(spark, files.record_version(spark, f"{folder}/extractions_csv", path))


def read_extraction_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an extraction exchange file into the declared extraction schema."""
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(h, f.dataType, True) for h, f in zip(EXTRACTION_CSV_HEADER, EXTRACTIONS.fields)])
    return files.read_csv(spark, path, schema, sep=";").toDF(*EXTRACTIONS.fieldNames())


def extraction_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Progress figures of an extraction run."""
    t = Tables(spark, base_dir)
    return X.extraction_summary(t.listings, t.agencies, t.fetched_pages, t.extraction_log)


def ingest_extraction_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the extraction log as its exchange file in seq order and read it back
    with the declared schema."""
    out_dir = files.new_output_dir(spark, "ingest_extraction_csv")
    path = f"{out_dir}/extraction_log_csv"
    log_rows = Tables(spark, base_dir).extraction_log
    ordered = log_rows.repartitionByRange("seq").sortWithinPartitions("seq")
    files.write_csv(ordered.select(*EXTRACTIONS.fieldNames()), path, sep=";", header=EXTRACTION_CSV_HEADER)
    return read_extraction_csv(spark, path)
