"""Approximate reports stay within their stated error; the full valuation agrees
with its parts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadra.operators import quality as Q
from quadra.operators import valuation as V
from quadra.operators.filters import filter_purpose, filter_sane_price
from quadra.sources.tables import Tables
from tests.helpers import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_tolerance(spark, scale):
    props = Tables(spark, data_dir(scale)).properties
    approx = {r.municipality_id: r for r in Q.approx_distinct_neighborhoods(props).collect()}
    exact = props.groupBy("municipality_id").agg(F.count_distinct("neighborhood").alias("n"),
                                                 F.count_distinct("source_url").alias("u")).collect()
    for r in exact:
        for got, want in ((approx[r.municipality_id].neighborhoods, r.n), (approx[r.municipality_id].urls, r.u)):
            assert abs(got - want) <= (2 if want < 40 else 0.05 * want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_rank_within_one_percent(spark, scale):
    props = Tables(spark, data_dir(scale)).properties
    approx = Q.approx_neighborhood_price_quantiles(props).collect()
    rows = filter_sane_price(filter_purpose(props, "venda")).filter(F.col("neighborhood").isNotNull())
    values = {}
    for r in rows.select("municipality_id", "neighborhood", "price_per_m2").collect():
        values.setdefault((r.municipality_id, r.neighborhood), []).append(r.price_per_m2)
    assert len(approx) == len(values)
    for r in approx:
        vs = np.sort(values[(r.municipality_id, r.neighborhood)])
        n = len(vs)
        assert r.n == n
        for q, got in ((0.25, r.p25_pm2), (0.5, r.median_pm2), (0.75, r.p75_pm2)):
            target = q * (n - 1)
            slack = max(1.0, 0.01 * n)
            ranks = np.nonzero(vs == got)[0]
            assert len(ranks) and np.min(np.abs(ranks - target)) <= slack, (q, got)


def test_valuation_agrees_with_its_parts(spark):
    t = Tables(spark, data_dir("sf0.01"))
    full = V.valuate(t.valuation_requests, t.properties)
    validated = V.validate_requests(t.valuation_requests)
    parts = V.estimate_prices(validated, t.properties)
    assert_same_rows(full.drop("comparables", "comparables_returned").toPandas(), parts.toPandas())
    flat = full.filter("status = 'ok'").select("request_id", F.explode("comparables").alias("c")).select(
        "request_id", "c.*")
    comps = V.nearest_comparables(validated, t.properties).join(
        parts.filter("status = 'ok'").select("request_id"), "request_id", "left_semi")
    assert_same_rows(flat.toPandas(), comps.toPandas())
    counts = full.filter("status = 'ok'").select((F.col("comparables_returned") == F.size("comparables")).alias("x"))
    assert counts.filter(~F.col("x")).count() == 0
