"""Link discovery, registration, collection-file merge and site profiling jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from quadra.operators import links as K
from quadra.sources import files
from quadra.sources.tables import Tables

log = logging.getLogger(__name__)

# Column names of the discovered-links exchange file.
LINKS_CSV_HEADER = ["url", "fonte", "status", "data_coleta"]


def extract_listing_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct listing links each agency's index pages point to."""
    t = Tables(spark, base_dir)
    return K.extract_listing_links(t.fetched_pages, t.agencies, t.municipalities)


def discover_listing_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register each newly found listing URL once, write the links file (comma CSV
    with BOM) and return the registered links."""
    t = Tables(spark, base_dir)
    links = K.discover_listing_links(t.fetched_pages, t.agencies, t.municipalities)
    out_dir = files.new_output_dir(spark, "discover_listing_links")
    path = files.write_table_version(links, f"{out_dir}/table")
    links = spark.read.parquet(path).select("url", "source", "listing_ref", "status", "collected_on")
    files.write_csv(links.select("url", "source", "status", "collected_on"), f"{out_dir}/links_csv", sep=",",
                    header=LINKS_CSV_HEADER)
    per_agency = links.groupBy("source").count().collect()
    log.info("links registered per agency: %s", {r["source"]: r["count"] for r in per_agency})
    return links


def register_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the links of earlier discovery files once per URL."""
    t = Tables(spark, base_dir)
    return K.register_links(t.link_log, t.agencies)


def merged(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return K.merge_collections(t.extraction_log, t.link_log)


def merge_collection_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the extraction file with the discovered-link file, write the merged
    file (semicolon CSV with BOM) and report rows added by each input."""
    t = Tables(spark, base_dir)
    out = K.merge_collections(t.extraction_log, t.link_log)
    primary_rows, secondary_rows = K.merge_counts(t.extraction_log, t.link_log)
    columns = out.columns if secondary_rows > 0 else [c for c in out.columns if c in t.extraction_log.columns]
    out_dir = files.new_output_dir(spark, "merge_collection_files")
    files.write_csv(K.merge_collections(t.extraction_log, t.link_log, in_order=True).select(*columns), f"{out_dir}/merged_csv", sep=";")
    log.info("merge: %d rows from the primary file, %d added from the link file", primary_rows, secondary_rows)
    return out


def collection_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per agency: pages read, links found and registered; rows added to the merge."""
    t = Tables(spark, base_dir)
    p, s = K.merge_counts(t.extraction_log, t.link_log)
    return K.collection_summary(t.fetched_pages, t.agencies, t.municipalities, p, s)


def profile_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scraping profile of every agency index page fetch."""
    t = Tables(spark, base_dir)
    return K.profile_pages(t.fetched_pages, t.agencies)


def profile_agency_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index page fetches per difficulty class."""
    t = Tables(spark, base_dir)
    return K.profile_summary(K.profile_pages(t.fetched_pages, t.agencies))
