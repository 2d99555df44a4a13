"""Statistics of the current market: any order of arrival gives what a look at all rows gives."""

import os

import numpy as np
import pandas as pd
import pytest

from quadra.operators import geocode as G
from quadra.operators import pages as X
from quadra.plans import incremental
from quadra.sources.tables import Tables
from quadra.streaming.market import GROUP, CurrentMarket, newest_offers
from tests.helpers import assert_same_rows, data_dir
from tests.test_backtest import _rounded


def _by_hand(t):
    newest, pages = {}, {}
    for r in G.add_neighborhood_key(t.listings, t.municipalities).collect():
        age = (r.collected_at is not None, r.collected_at or 0, r.id)
        if r.source_url and (r.source_url not in newest or age > newest[r.source_url][0]):
            newest[r.source_url] = age, r
    for r in X.classify_pages(t.fetched_pages).join(t.fetched_pages.select("page_id", "fetched_at"), "page_id").filter("status <> 'erro'").collect():
        if r.url not in pages or (r.fetched_at, r.page_id) > pages[r.url][0]:
            pages[r.url] = (r.fetched_at, r.page_id), r
    groups = {}
    for url, (_, r) in newest.items():
        page = pages.get(url, (None, None))[1]
        market = {"venda": "venda", "venda-e-locacao": "venda", "locacao": "locacao"}.get(r.purpose)
        withdrawn = page and page.status == "removido" and (r.collected_at is None or page.fetched_at > r.collected_at)
        if not withdrawn and r.neighborhood is not None and market:
            groups.setdefault((r.municipality_id, r.neighborhood, market), []).append(r.price_per_m2)
    out = []
    for key, prices in groups.items():
        sane = [p for p in prices if p is not None and 10 <= p <= 20000]
        out.append((*key, len(prices), len(sane), *([_rounded(x) for x in np.percentile(sane, [25, 50, 75])] if sane else [None] * 3)))
    return pd.DataFrame(out, columns=[*GROUP, "offers", "n_com_m2", "p25_pm2", "median_pm2", "p75_pm2"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_run_over_all_rows(spark, scale):
    got = incremental.current_market_prices(spark, data_dir(scale)).toPandas()
    assert_same_rows(got, _by_hand(Tables(spark, data_dir(scale))))


def test_batches_in_any_order_with_a_restart_and_a_replay(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.001"))
    sources = {"listings": t.listings, "pages": t.fetched_pages}
    market = CurrentMarket(spark, str(tmp_path / "tables"), t.municipalities)
    market.offers.merge_after = market.counts.merge_after = market.served.merge_after = 2
    for part in (2, 0, 1):  # newest rows don't come last
        for name, rows in sources.items():
            third = rows.filter(f"{'id' if name == 'listings' else 'page_id'} % 3 = {part}")
            third.coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        market.follow(str(tmp_path / "listings"), str(tmp_path / "pages"), str(tmp_path / "checkpoint"), 1).awaitTermination()
    expected = _by_hand(t)
    assert_same_rows(market.statistics().toPandas(), expected)

    # A later snapshot moves one offer to another town; handling the batch twice counts it once.
    moved = t.listings.filter("source_url <> '' AND purpose = 'venda' AND collected_at IS NOT NULL").limit(1)
    moved = moved.selectExpr("* EXCEPT (collected_at, municipality_id)", "timestamp_ntz'2030-01-01' AS collected_at", "municipality_id + 1 AS municipality_id")
    batch = newest_offers(moved, t.fetched_pages.limit(0)).checkpoint()
    market.update(batch, 90)
    once = market.statistics().toPandas()
    market.update(batch, 90)
    assert_same_rows(market.statistics().toPandas(), once)
    assert once["offers"].sum() in (expected["offers"].sum(), expected["offers"].sum() + 1)
    assert os.path.isdir(tmp_path / "tables" / "price_counts" / "versions")
