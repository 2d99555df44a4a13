"""Property syncs and their audit against a pandas recomputation from the geocoded table."""

import pandas as pd
import pytest

from quadra.operators import geocode as G
from quadra.operators import updates as U
from quadra.sources.tables import Tables
from tests.helpers import assert_same_rows, data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def inputs(spark, request):
    t = Tables(spark, data_dir(request.param))
    geocoded = G.geocode_listings(t.listings, t.municipalities).checkpoint(eager=True)
    return t.properties, geocoded, t.properties.toPandas(), geocoded.toPandas()


def _latest(df, need_lat):
    rows = df[df.source_url.notna() & (df.source_url != "")]
    if need_lat:
        rows = rows[rows.latitude.notna()]
    return rows.sort_values("id").groupby("source_url").tail(1).set_index("source_url")


def test_sync_coordinates(inputs):
    props, geocoded, p, g = inputs
    src = _latest(g, need_lat=True)
    exp = p.copy()
    hit = exp.source_url.isin(src.index)
    for c in ("latitude", "longitude", "distance_to_landmark_m"):
        exp.loc[hit, c] = exp.loc[hit, "source_url"].map(src[c]).values
    got = U.sync_coordinates(props, geocoded).drop("_updated").toPandas()
    assert_same_rows(got, exp)


def test_sync_neighborhoods_null_overwrites(inputs):
    props, geocoded, p, g = inputs
    src = _latest(g, need_lat=False)
    exp = p.copy()
    hit = exp.source_url.isin(src.index)
    exp["neighborhood"] = exp["neighborhood"].astype(object)
    exp.loc[hit, "neighborhood"] = exp.loc[hit, "source_url"].map(src["neighborhood"]).values
    got = U.sync_neighborhoods(props, geocoded).drop("_updated").toPandas()
    assert_same_rows(got, exp)


def test_sync_audit(inputs):
    props, geocoded, p, g = inputs
    pts, keys = _latest(g, True), _latest(g, False)
    urls = set(p.source_url.dropna()) - {""}
    after = p.copy()
    hit = after.source_url.isin(keys.index)
    after.loc[hit, "neighborhood"] = after.loc[hit, "source_url"].map(keys["neighborhood"]).values
    exp = pd.DataFrame([{
        "point_rows_updated": int(p.source_url.isin(pts.index).sum()),
        "point_urls_unmatched": len(set(pts.index) - urls),
        "key_rows_matched": int(hit.sum()),
        "key_urls_unmatched": len(set(keys.index) - urls),
        "distinct_before": p.neighborhood.dropna().nunique(),
        "distinct_after": after.neighborhood.dropna().nunique(),
        "null_after": int(after.neighborhood.isna().sum()),
    }])
    assert_same_rows(U.sync_audit(props, geocoded).toPandas(), exp)


def test_syncs_are_idempotent(inputs):
    props, geocoded, p, _ = inputs
    for sync in (U.sync_coordinates, U.sync_neighborhoods):
        once = sync(props, geocoded).drop("_updated")
        twice = sync(once, geocoded).drop("_updated")
        assert_same_rows(once.toPandas(), twice.toPandas())
        assert once.count() == len(p)
