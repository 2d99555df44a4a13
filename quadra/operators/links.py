"""Listing link discovery from agency index pages, link registration, the
collection-file merge and scraping profiles of index pages.

Agencies and municipalities are fixed dimension tables and are broadcast.
Anchors are extracted and resolved inside the JVM, in one pass over the pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadra.config import DEFAULT_PARAMS, Params
from quadra.functions import html as H
from quadra.functions.urls import listing_ref, resolve_url

_MAX_ORDER = 2147483647


def agency_index_pages(agencies: DataFrame, municipalities: DataFrame) -> DataFrame:
    """One row per (agency, index URL) with the agency's priority, patterns and home-town slug."""
    towns = municipalities.select(F.col("id").alias("municipality_id"), "slug")
    return F.broadcast(
        agencies.select("source", "source_order", "municipality_id", "link_patterns",
                        F.explode("index_urls").alias("url"))
        .join(F.broadcast(towns), "municipality_id", "left")
    )


def _index_fetches(pages: DataFrame, agencies: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Status-200 fetches with HTML of agency index pages, one row per (fetch, agency)."""
    fetched = pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull()).select("page_id", "url", "html")
    return fetched.join(agency_index_pages(agencies, municipalities), "url")


def found_links(pages: DataFrame, agencies: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Every kept link occurrence: (page_id, source, source_order, url)."""
    idx = _index_fetches(pages, agencies, municipalities)
    hrefs = idx.select(
        "page_id", F.col("url").alias("page_url"), "source", "source_order", "link_patterns", "slug",
        F.explode(H.anchor_hrefs(H.without_comments_and_scripts(F.col("html")))).alias("href"),
    )
    matching = hrefs.filter(
        F.exists("link_patterns", lambda p: F.lower(F.col("href")).contains(F.lower(p)))
    ).drop("link_patterns")
    absolute = matching.withColumn("url", resolve_url(F.col("page_url"), F.col("href")))
    return absolute.filter(F.lower(F.col("url")).contains(F.col("slug"))).select(
        "page_id", "source", "source_order", "url"
    )


def extract_listing_links(pages: DataFrame, agencies: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Distinct (source, url) of kept links, with the number of index fetches yielding each."""
    return found_links(pages, agencies, municipalities).groupBy("source", "url").agg(
        F.count_distinct("page_id").alias("pages")
    )


def discover_listing_links(pages: DataFrame, agencies: DataFrame, municipalities: DataFrame,
                           params: Params = DEFAULT_PARAMS) -> DataFrame:
    """One registered row per distinct absolute link: the finding agency with the
    smallest priority, the listing reference, pending status and the run date."""
    first = found_links(pages, agencies, municipalities).groupBy("url").agg(
        F.min(F.struct("source_order", "source")).alias("_s")
    )
    return first.select(
        "url", F.col("_s.source").alias("source"), listing_ref(F.col("url")).alias("listing_ref"),
        F.lit(params.pending_status).alias("status"), F.lit(params.run_date).alias("collected_on"),
    )


def register_links(links: DataFrame, agencies: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row per distinct URL of earlier link files; the first source by agency
    priority wins (unknown sources after all, then by text; NULL when none)."""
    orders = F.broadcast(agencies.select(F.col("source").alias("_src"), "source_order"))
    j = links.join(orders, F.col("source") == F.col("_src"), "left")
    pick = F.when(
        F.col("source").isNotNull(),
        F.struct(F.coalesce(F.col("source_order"), F.lit(_MAX_ORDER)).alias("o"), F.col("source").alias("s")),
    )
    return j.groupBy("url").agg(F.min(pick).alias("_p")).select(
        "url", F.col("_p.s").alias("source"), listing_ref(F.col("url")).alias("listing_ref"),
        F.lit(params.pending_status).alias("status"), F.lit(params.run_date).alias("collected_on"),
    )


MERGED_COLUMNS = ["collected_on", "extracted_at", "http_status", "id", "latitude", "listing_ref",
                  "longitude", "seq", "source", "status", "url"]


def merge_collections(primary: DataFrame, secondary: DataFrame, order: str = "seq", in_order: bool = False) -> DataFrame:
    """Every primary row, plus the first secondary row (by ``order``) of each URL
    the primary lacks; columns are the sorted union, gaps NULL. With ``in_order``,
    primary rows come first and each input's rows follow ``order``."""
    first = secondary.groupBy("url").agg(F.min(F.struct(order, *[c for c in secondary.columns
                                                                  if c not in (order, "url")])).alias("_r"))
    first = first.select("url", "_r.*")
    added = first.join(primary.select("url").distinct(), "url", "left_anti")
    cols = sorted(set(primary.columns) | set(secondary.columns))
    if in_order:
        merged = primary.withColumn("_added", F.lit(False)).unionByName(added.withColumn("_added", F.lit(True)), allowMissingColumns=True)
        return merged.repartitionByRange("_added", order).sortWithinPartitions("_added", order).select(*cols)
    merged = primary.unionByName(added, allowMissingColumns=True)
    return merged.select(*cols)


def secondary_rows_added(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """URLs of the secondary file the primary lacks (one row each)."""
    return secondary.select("url").distinct().join(primary.select("url").distinct(), "url", "left_anti")


def merge_counts(primary: DataFrame, secondary: DataFrame) -> tuple[int, int]:
    """Rows the merge takes from each file, computed in one small aggregation."""
    row = (
        primary.select(F.lit(1).alias("_p"), F.lit(0).alias("_s"))
        .unionByName(secondary_rows_added(primary, secondary).select(F.lit(0).alias("_p"), F.lit(1).alias("_s")))
        .agg(F.coalesce(F.sum("_p"), F.lit(0)).alias("p"), F.coalesce(F.sum("_s"), F.lit(0)).alias("s"))
        .first()
    )
    return int(row["p"]), int(row["s"])


def collection_summary(pages: DataFrame, agencies: DataFrame, municipalities: DataFrame,
                       primary_rows: int, secondary_rows: int, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Per agency: index pages read, links found, links registered; and the rows
    each file adds to the merge (the same on every row)."""
    fetches = _index_fetches(pages, agencies, municipalities).groupBy("source").agg(
        F.count(F.lit(1)).alias("pages_read")
    )
    # Each link once per agency; its registering agency is the first by priority.
    per_agency = found_links(pages, agencies, municipalities).groupBy("url", "source").agg(F.min("source_order").alias("o"))
    per_link = per_agency.groupBy("url").agg(F.collect_list("source").alias("finders"), F.min(F.struct("o", "source")).alias("first"))
    counts = per_link.select(F.explode("finders").alias("source"), F.col("first.source").alias("owner")).groupBy("source").agg(
        F.count(F.lit(1)).alias("links_found"), F.count_if(F.col("source") == F.col("owner")).alias("links_registered")
    )
    base = agencies.select("source").join(fetches, "source", "left").join(counts, "source", "left")
    return base.select(
        "source",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("pages_read", "links_found", "links_registered")],
        F.lit(primary_rows).cast("long").alias("primary_rows"),
        F.lit(secondary_rows).cast("long").alias("secondary_rows"),
    )


def profile_pages(pages: DataFrame, agencies: DataFrame) -> DataFrame:
    """Scraping profile of every agency index page fetch."""
    owners = F.broadcast(
        agencies.select(F.explode("index_urls").alias("url"), F.struct("source_order", "source").alias("_o"))
        .groupBy("url").agg(F.min("_o").alias("_o"))
        .select("url", F.col("_o.source").alias("source"))
    )
    rows = pages.drop("source").join(owners, "url").filter((F.col("http_status") == 200) | (F.col("http_status") == 0))
    html = F.coalesce(F.col("html"), F.lit(""))
    clean = H.without_comments_and_scripts(html)
    hrefs = H.anchor_hrefs(clean)
    listing_links = F.filter(hrefs, lambda h: (h != "") & H.contains_any(h, H.LINK_TERMS))
    examples = F.slice(F.array_sort(F.array_distinct(listing_links)), 1, 5)
    containers = F.size(F.filter(H.container_classes(clean), lambda c: H.contains_any(c, H.CONTAINER_TERMS)))
    forms = H.form_control_count(clean)
    api = F.exists(H.script_bodies(html), lambda b: b.contains("fetch") | F.lower(b).contains("api"))
    profiled = rows.select(
        "page_id", "source", "url", "http_status",
        F.length(html).alias("html_length"), H.title_text(clean).alias("title"),
        containers.alias("containers"), examples.alias("example_links"), forms.alias("form_controls"),
        api.alias("api_hint"),
    ).withColumn("links", F.size("example_links"))
    ok = F.col("http_status") == 200
    difficulty = (
        F.when(~ok, F.lit("error"))
        .when((F.col("containers") > 0) | (F.col("links") > 0), F.lit("easy"))
        .when(F.col("form_controls") > 0, F.lit("medium"))
        .otherwise(F.lit("hard"))
    )

    def when_ok(name, dtype):
        return F.when(ok, F.col(name)).otherwise(F.lit(None).cast(dtype)).alias(name)

    return profiled.select(
        "page_id", "source", "url",
        when_ok("html_length", "int"), when_ok("title", "string"), when_ok("containers", "int"),
        when_ok("links", "int"), when_ok("example_links", "array<string>"), when_ok("form_controls", "int"),
        when_ok("api_hint", "boolean"), difficulty.alias("difficulty"),
    )


def profile_summary(profiles: DataFrame) -> DataFrame:
    """Fetches per difficulty class."""
    return profiles.groupBy("difficulty").agg(F.count(F.lit(1)).alias("pages"))
