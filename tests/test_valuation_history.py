"""Valuations as of an earlier time and time on the market, against plain loops over lists."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quadra.operators import geocode as G
from quadra.operators import pages as X
from quadra.operators import valuation as V
from quadra.operators.survival import time_on_market
from quadra.operators.valuation_history import totals_before
from quadra.plans import history, valuation
from quadra.sources.tables import Tables
from tests.helpers import assert_same_rows, data_dir
from tests.test_backtest import _rounded

FALLBACK = "tipo no municipio (bairro tinha amostra pequena)"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_request_sees_only_earlier_listings(spark, scale):
    t = Tables(spark, data_dir(scale))
    markets = defaultdict(list)
    for r in G.add_neighborhood_key(t.listings, t.municipalities).collect():
        if r.price_per_m2 is not None and 10 <= r.price_per_m2 <= 20000 and r.collected_at:
            markets[r.municipality_id, r.property_type].append(r)
    times = {r.request_id: r.requested_at for r in t.valuation_requests.collect()}
    expected = {}
    for r in V.validate_requests(t.valuation_requests).collect():
        if r.status != "valid":
            expected[r.request_id] = ("invalid_request", None, 0, None, None, None, None)
            continue
        town = [s for s in markets[r.municipality_id, r.property_type] if s.collected_at < times[r.request_id]]
        near = [s for s in town if s.neighborhood == r.neighborhood]
        small = r.neighborhood is not None and len(near) < 3
        sample = near if r.neighborhood is not None and not small else town
        q = [_rounded(x) for x in np.percentile([s.price_per_m2 for s in sample], [25, 50, 75])] if sample else [None] * 3
        expected[r.request_id] = ("ok" if sample else "no_comparables", FALLBACK if small else "bairro", len(sample), *q, max((s.collected_at for s in sample), default=None))
    got = valuation.valuate_requests_as_of(spark, data_dir(scale)).collect()
    assert {r.request_id: (r.status, r.basis, r.sample_size or 0, r.p25_pm2, r.price_per_m2_median, r.p75_pm2, r.newest_sample_at) for r in got} == expected
    assert len(got) == len(expected)
    assert all(r.low <= r.estimated_price <= r.high for r in got if r.status == "ok")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_time_on_market_equals_following_each_offer(spark, scale):
    t = Tables(spark, data_dir(scale))
    seen, newest = defaultdict(list), {}
    for r in t.listings.filter("collected_at is not null and source_url <> ''").collect():
        seen[r.source_url].append((r.collected_at, False))
        newest[r.source_url] = max(newest.get(r.source_url, (r.collected_at, r.id, r)), (r.collected_at, r.id, r), key=lambda v: v[:2])
    pages = X.classify_pages(t.fetched_pages).join(t.fetched_pages.selectExpr("page_id", "fetched_at AS at"), "page_id")
    for r in [*pages.collect(), *t.extraction_log.selectExpr("*", "extracted_at AS at").collect()]:
        if r.status != "erro":
            seen[r.url].append((r.at, r.status == "removido"))
    markets = defaultdict(list)
    for url, (_, _, r) in newest.items():
        market = {"venda": "venda", "venda-e-locacao": "venda", "locacao": "locacao"}.get(r.purpose)
        opened = [at for at, gone in seen[url] if not gone]
        end = min((at for at, gone in seen[url] if gone and at > max(opened)), default=None)
        if market:
            markets[r.municipality_id, market].append((((end or max(opened)).date() - min(opened).date()).days, end is not None))
    out = []
    for key, offers in markets.items():
        share, reached = 1.0, {0.75: None, 0.5: None}
        for day in sorted({d for d, _ in offers}):
            share *= 1 - sum(closed for d, closed in offers if d == day) / sum(d >= day for d, _ in offers)
            reached = {limit: day if first is None and share <= limit + 1e-9 else first for limit, first in reached.items()}
        out.append((*key, len(offers), sum(c for _, c in offers), *reached.values()))
    expected = pd.DataFrame(out, columns=["municipality_id", "purpose", "offers", "closed", "quarter_gone_days", "half_gone_days"])
    assert_same_rows(history.time_on_market(spark, data_dir(scale)).toPandas(), expected)


def test_survival_by_hand(spark):
    rows = [(1, "venda", d, c) for d, c in [(5, True), (5, False), (10, True), (20, True)]]
    found = time_on_market(spark.createDataFrame(rows, "municipality_id int, purpose string, days int, closed boolean")).collect()
    # Still open: 3/4 after day 5; 3/4 * 1/2 after day 10, when two offers were left.
    assert [tuple(r) for r in found] == [(1, "venda", 4, 3, 5, 10)]


def test_totals_of_each_branch_before_a_moment(spark):
    hour = 3_600_000_000
    rows = [(k, at * hour, b, 1) for k in "ab" for at, b in ((1, 0), (5, 2), (5, 2), (23, 1), (30, 0), (31, 2), (60, 1))]
    asked = [("a", at * hour) for at in (0, 5, 6, 30, 31, 59, 61)] + [("c", 9 * hour)]
    found = totals_before(spark.createDataFrame(rows, "k string, at long, branch int, one int"), spark.createDataFrame(asked, "k string, at long"), ["k"], {"n": (F.sum, "one")}, 3)
    assert {tuple(r) for r in found.collect()} == {(k, at, *[sum(r[0] == k and r[1] < at and r[2] == i for r in rows) for i in range(3)]) for k, at in asked}
