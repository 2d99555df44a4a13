"""Plan shape: no Cartesian products, no unpartitioned windows, no Python outside
link resolution, pushed-down scans; results independent of partitioning."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from quadra.operators import geocode as G
from quadra.plans import geocode, links, market, pages, quality, updates, valuation
from quadra.sources.tables import Tables
from tests.helpers import assert_same_rows, data_dir

PURE_JOBS = {
    "neighborhood_stats": market.neighborhood_stats,
    "explore_neighborhoods": market.explore_neighborhoods,
    "explore_neighborhoods_premium": market.explore_neighborhoods_premium,
    "explore_all_markets": market.explore_all_markets,
    "neighborhood_map_layer": market.neighborhood_map_layer,
    "valuation_form_neighborhoods": market.valuation_form_neighborhoods,
    "municipality_overview": market.municipality_overview,
    "explorer_summary": market.explorer_summary,
    "price_quartiles": valuation.price_quartiles,
    "estimate_prices": valuation.estimate_prices,
    "nearest_comparables": valuation.nearest_comparables,
    "valuate_requests": valuation.valuate_requests,
    "geocoded": geocode.geocoded,
    "validate_neighborhoods": geocode.validate_neighborhoods,
    "neighborhood_key_map": geocode.neighborhood_key_map,
    "geocode_summary": geocode.geocode_summary,
    "extracted": pages.extracted,
    "extraction_summary": pages.extraction_summary,
    "extraction_state": pages.extraction_state,
    "extract_listing_links": links.extract_listing_links,
    "register_links": links.register_links,
    "merged": links.merged,
    "profile_pages": links.profile_pages,
    "applied": updates.applied,
    "update_audit": updates.update_audit,
    "data_quality_check": quality.data_quality_check,
    "coverage_by_town": quality.coverage_by_town,
}
PYTHON_ALLOWED = {"extract_listing_links"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PURE_JOBS))
def test_plan_shape(spark, name):
    plan = _plan(PURE_JOBS[name](spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    for window in re.findall(r"Window \[.*", plan):
        assert "windowspecdefinition(" in window
        assert not re.search(r"windowspecdefinition\((?:[a-z_]+#\d+ (?:ASC|DESC)|specifiedwindowframe)", window), window
    if name not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_filters_reach_the_scan(spark):
    plan = _plan(market.neighborhood_stats(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*In\(purpose", plan) or "PushedFilters: [In(purpose" in plan
    scan = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "title" not in scan and "source_url" not in scan


@pytest.mark.parametrize("name", ["explore_neighborhoods", "nearest_comparables", "validate_neighborhoods",
                                  "extracted", "explore_all_markets"])
def test_results_do_not_depend_on_partitioning(spark, name):
    base = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = PURE_JOBS[name](spark, base).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = PURE_JOBS[name](spark, base).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(a, b)


def test_updates_are_idempotent(spark):
    base = data_dir("sf0.01")
    from quadra.operators import updates as U
    from quadra.sources.tables import Tables

    t = Tables(spark, base)
    once = U.apply_coordinates(t.listings, t.extraction_log, t.municipalities).drop("_updated")
    twice = U.apply_coordinates(once, t.extraction_log, t.municipalities).drop("_updated")
    assert_same_rows(once.toPandas(), twice.toPandas())
    assert once.count() == t.listings.count()


def test_listings_meet_their_centroid_and_check_in_one_join(spark):
    plan = _plan(geocode.geocoded(spark, data_dir("sf0.001")))
    assert len(re.findall(r"Join \[[^\]]*_jk#\d+[^\]]*\], .*LeftOuter", plan)) == 1


def test_names_are_cleaned_once_for_the_point_pool(spark, monkeypatch):
    t = Tables(spark, data_dir("sf0.001"))
    keyed, plans = G.keyed_points(t.listings, t.municipalities), []
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, eager=True: plans.append(_plan(df)) or df)
    G.point_pool(keyed)
    assert not [line for line in plans[0].splitlines() if "Filter" in line and "regexp_replace" in line]
