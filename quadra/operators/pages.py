"""Coordinate extraction from fetched listing detail pages.

Pages are an input table (one row per fetch); nothing is fetched here. A
URL's outcome across runs is chosen with one hash aggregation per URL (a max
or min over a struct whose leading fields are the ordering keys), which
Spark partially aggregates before the shuffle, so refetched URLs do not
gather in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.config import (
    DEFAULT_PARAMS, STATUS_ERROR, STATUS_NO_MAP, STATUS_OK, STATUS_OUT_OF_REGION, STATUS_REMOVED, Params,
)
from quadra.functions.geo import in_box
from quadra.functions.html import first_map_point

EXTRACTION_COLUMNS = ["id", "source", "url", "latitude", "longitude", "status", "http_status"]


def extract_map_coordinates(pages: DataFrame) -> DataFrame:
    """First accepted map point of every page with HTML."""
    return (
        pages.filter(F.col("html").isNotNull())
        .select("page_id", first_map_point(F.col("html")).alias("_mp"))
        .select("page_id", F.col("_mp.lat").alias("latitude"), F.col("_mp.lng").alias("longitude"))
    )


def failed_fetch() -> Column:
    """The status of a fetch that brought no page, removed or an error; NULL for all others.

    It needs no look at the HTML, so questions that don't concern the map use it alone.
    """
    status = F.when(F.col("http_status").isin(404, 410), F.lit(STATUS_REMOVED)).otherwise(F.lit(STATUS_ERROR))
    return F.when(F.col("html").isNull(), status)


def with_classification(pages: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Add ``status``, ``latitude`` and ``longitude`` of each fetch from its HTTP
    outcome and embedded point (the map patterns run once per page)."""
    located = pages.withColumn("_mp", first_map_point(F.col("html")))
    lat, lng = F.col("_mp.lat"), F.col("_mp.lng")
    without_page = failed_fetch()
    status = (
        F.when(without_page.isNotNull(), without_page)
        .when(lat.isNull(), F.lit(STATUS_NO_MAP))
        .when(in_box(lat, lng, params), F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_OUT_OF_REGION))
    )
    return (
        located.withColumn("status", status)
        .withColumn("latitude", lat)
        .withColumn("longitude", lng)
        .drop("_mp")
    )


def classify_pages(pages: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Extraction status of every fetch from its HTTP outcome and embedded point."""
    return with_classification(pages.select("page_id", "url", "http_status", "html"), params).select(
        "page_id", "url", "http_status", "status", "latitude", "longitude"
    )


def extraction_targets(listings: DataFrame, agencies: DataFrame) -> DataFrame:
    """Listing URLs to fetch: NULL latitude, a URL and a source whose pages carry maps.

    One row per URL with the id and source of its smallest-id listing.
    """
    # Agencies is a fixed table of a few rows.
    mapped = F.broadcast(agencies.filter(F.col("has_map")).select(F.col("source").alias("_src")).distinct())
    rows = listings.filter(
        F.col("latitude").isNull() & F.col("source_url").isNotNull() & (F.col("source_url") != "")
    ).join(mapped, F.col("source") == F.col("_src"), "left_semi")
    return rows.groupBy(F.col("source_url").alias("url")).agg(F.min(F.struct("id", "source")).alias("_t")).select(
        "url", "_t.id", "_t.source"
    )


def finished_urls(extractions: DataFrame) -> DataFrame:
    """URLs with at least one outcome other than an error."""
    return extractions.filter(F.col("status") != STATUS_ERROR).select("url").distinct()


def pending_urls(targets: DataFrame, extractions: DataFrame) -> DataFrame:
    """Targets without a finished extraction; URLs with only errors are retried."""
    done = extractions.filter(F.col("status") != STATUS_ERROR).select("url")
    return targets.join(done, "url", "left_anti")


def extraction_state(extractions: DataFrame) -> DataFrame:
    """Current outcome per URL: its last non-error row, else its last error."""
    fields = ["seq", "id", "source", "latitude", "longitude", "status", "http_status", "extracted_at"]
    best = F.max(F.struct((F.col("status") != STATUS_ERROR).alias("_ok"), *fields))
    return extractions.groupBy("url").agg(best.alias("_b"), F.count(F.lit(1)).alias("runs")).select(
        "url", *[F.col(f"_b.{f}").alias(f) for f in fields], "runs"
    )


def done_rows(extractions: DataFrame) -> DataFrame:
    """Per URL, the stored row with the greatest seq among its non-error rows."""
    fields = ["seq", "id", "source", "latitude", "longitude", "status", "http_status"]
    best = F.max(F.struct(*fields))
    return (
        extractions.filter(F.col("status") != STATUS_ERROR)
        .groupBy("url").agg(best.alias("_b"))
        .select(*[F.col(f"_b.{f}").alias(f) for f in fields if f != "seq"], "url")
        .select(*EXTRACTION_COLUMNS)
    )


def page_outcomes(pages: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """The outcome of every URL in ``pages``, which are classified first."""
    return url_outcomes(with_classification(pages.select("url", "fetched_at", "page_id", "http_status", "html"), params))


def url_outcomes(classified: DataFrame) -> DataFrame:
    """Per URL: the first fetch in (fetched_at, page_id) order whose status is not
    an error, else the last fetch; with its status, point and HTTP status."""
    key = F.struct("fetched_at", "page_id", "status", "latitude", "longitude", "http_status")
    not_error = F.col("status") != STATUS_ERROR
    agg = classified.groupBy("url").agg(
        F.min(F.when(not_error, key)).alias("_first_ok"),
        F.max(key).alias("_last"),
    )
    chosen = F.coalesce(F.col("_first_ok"), F.col("_last"))
    return agg.select("url", chosen.status.alias("status"), chosen.latitude.alias("latitude"),
                      chosen.longitude.alias("longitude"), chosen.http_status.alias("http_status"))


def process_pending(pending: DataFrame, pages: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """This run's rows: one per pending target that has at least one fetch."""
    outcomes = page_outcomes(pages.join(pending.select("url"), "url", "left_semi"), params)
    return pending.join(outcomes, "url").select(*EXTRACTION_COLUMNS)


# Pages classified by one task, and the most tasks that one run is cut into.
PAGES_PER_SAVE, MOST_SAVES = 25, 20_000
_CLASSIFIED = "page_id long, url string, fetched_at timestamp_ntz, http_status int, status string, latitude double, longitude double"


def saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages that an extraction run has classified so far."""
    try:
        return spark.read.schema(_CLASSIFIED).parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _CLASSIFIED)


def classify_and_save(pending: DataFrame, pages: DataFrame, folder: str, pages_per_save: int = PAGES_PER_SAVE,
                      classify: Callable[[DataFrame], DataFrame] = with_classification) -> DataFrame:
    """Classify the pages of ``pending`` URLs and return them, saving progress in ``folder``.

    Pages are dealt to many small tasks, and each task's file is moved to ``folder`` as
    soon as the task ends, not when the whole run does. A run that is stopped keeps
    what its finished tasks did; the next one with the same ``folder`` leaves those pages
    out. Very large runs save larger parts, so that they have ``MOST_SAVES`` at most.
    """
    spark = pages.sparkSession
    wanted = pages.join(pending.select("url"), "url", "left_semi").join(saved_pages(spark, folder).select("page_id"), "page_id", "left_anti")
    left = wanted.count()  # reads no HTML
    if left:
        # Twice as many tasks as needed on average, since a hash deals pages unevenly.
        parts = min(MOST_SAVES, -(-2 * left // pages_per_save))
        dealt = wanted.select("page_id", "url", "fetched_at", "http_status", "html").repartition(parts, "page_id")
        columns = [c.split()[0] for c in _CLASSIFIED.split(", ")]
        classify(dealt).select(*columns).write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(folder)
    return saved_pages(spark, folder)


def merge_extractions(previous: DataFrame, new: DataFrame) -> DataFrame:
    """The extraction file after a run: the last non-error row per URL of earlier
    runs, plus this run's rows (which only cover URLs without a finished row)."""
    return done_rows(previous).unionByName(new.select(*EXTRACTION_COLUMNS))


def extract_detail_coordinates(listings: DataFrame, agencies: DataFrame, pages: DataFrame,
                               extractions: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """The rewritten extraction file: every finished row, plus this run's outcomes."""
    targets = extraction_targets(listings, agencies)
    pending = pending_urls(targets, extractions)
    return merge_extractions(extractions, process_pending(pending, pages, params))


def extraction_summary(listings: DataFrame, agencies: DataFrame, pages: DataFrame,
                       extractions: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Targets, already done, pending and this run's outcomes per status, in one row."""
    targets = extraction_targets(listings, agencies)
    pending = pending_urls(targets, extractions)
    run = process_pending(pending, pages, params)
    # One aggregation over tagged rows of the four inputs.
    tag = F.col("_tag")
    tagged = (
        targets.select(F.lit("targets").alias("_tag"), F.lit(None).cast("string").alias("status"))
        .unionByName(finished_urls(extractions).select(F.lit("done").alias("_tag"), F.lit(None).cast("string").alias("status")))
        .unionByName(pending.select(F.lit("pending").alias("_tag"), F.lit(None).cast("string").alias("status")))
        .unionByName(run.select(F.lit("run").alias("_tag"), "status"))
    )
    run_rows = tag == "run"
    return tagged.agg(
        F.count_if(tag == "targets").alias("targets"),
        F.count_if(tag == "done").alias("done"),
        F.count_if(tag == "pending").alias("pending"),
        F.count_if(run_rows).alias("processed"),
        *[F.count_if(run_rows & (F.col("status") == s)).alias(s) for s in
          (STATUS_OK, STATUS_REMOVED, STATUS_ERROR, STATUS_NO_MAP, STATUS_OUT_OF_REGION)],
    )
