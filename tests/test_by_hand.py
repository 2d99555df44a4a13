"""Reports and updates over a few rows made up for the tests, with results worked out by hand."""

import datetime as dt

from quadra.operators import geocode as G
from quadra.operators import history as H
from quadra.operators import links as K
from quadra.sources.tables import AGENCIES, FETCHED_PAGES, LISTINGS, MUNICIPALITIES


def _table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def _towns(spark):
    return _table(spark, MUNICIPALITIES, [
        {"id": 1, "name": "Serra", "state": "PR", "slug": "serra", "landmark_lat": -26.0, "landmark_lng": -53.0},
        {"id": 2, "name": "Vale", "state": "PR", "slug": "vale"}])


def _listings(spark, rows):
    return _table(spark, LISTINGS, [{"municipality_id": 1, "title": "t"} | r for r in rows])


def test_centroids_fill_only_unusable_points(spark):
    listings = _listings(spark, [
        {"id": 1, "neighborhood_raw": "Centro", "latitude": -26.125, "longitude": -53.0, "distance_to_landmark_m": 7},
        {"id": 2, "neighborhood_raw": "Bairro Centro", "latitude": -26375000.0, "longitude": -53000000.0},
        {"id": 3, "neighborhood_raw": "centro"},
        {"id": 4, "neighborhood_raw": "CENTRO", "latitude": -26.5, "longitude": 0.0, "distance_to_landmark_m": 9},
        {"id": 5, "neighborhood_raw": "Rua A", "latitude": 0.0, "longitude": 0.0, "distance_to_landmark_m": 9},
        {"id": 6, "municipality_id": 2, "neighborhood_raw": "Centro"},
    ])
    got = {r.id: (r.latitude, r.longitude, r.distance_to_landmark_m, r.precision_level) for r in G.backfill_coordinates(listings, _towns(spark)).collect()}
    # The median of -26.125 and -26.375 lies a quarter degree of latitude from the landmark: 6371000 * pi / 180 / 4 = 27798.7 m.
    assert got == {
        1: (-26.125, -53.0, 7, "address_original"),
        2: (-26375000.0, -53000000.0, None, "address_original"),  # usable, so its stored scale stays
        3: (-26.25, -53.0, 27799, "neighborhood_centroid"),
        4: (-26.25, -53.0, 27799, "neighborhood_centroid"),
        5: (0.0, 0.0, 9, "none"),
        6: (None, None, None, "none"),
    }


def test_spellings_and_misplaced_listings(spark):
    near = [{"id": i, "neighborhood_raw": "Centro", "latitude": -26.0, "longitude": -53.0, "source_url": f"u{i % 2}"} for i in range(3)]
    far = {"id": 9, "neighborhood_raw": " centro ", "latitude": -26.1, "longitude": -53.0, "source_url": "far"}
    listings = _listings(spark, [*near, far, {"id": 10, "neighborhood_raw": "Av. Brasil"}])
    spellings = {(r.neighborhood_raw, r.neighborhood, r.rows, r.urls) for r in G.neighborhood_key_map(listings, _towns(spark)).collect()}
    assert spellings == {("Centro", "CENTRO", 3, 2), (" centro ", "CENTRO", 1, 1), ("Av. Brasil", None, 1, 0)}
    checked = G.with_neighborhood_check(G.keyed_points(listings, _towns(spark)))
    # 0.1 degrees of latitude are 11119.5 m; the others' median stays at their common point without the far one.
    assert {r.id: r.distance_to_centroid_m for r in checked.collect()} == {0: 0, 1: 0, 2: 0, 9: 11119, 10: None}


def test_links_found_per_agency(spark):
    agencies = _table(spark, AGENCIES, [
        {"source": "A", "name": "a", "municipality_id": 1, "source_order": 1, "has_map": True, "index_urls": ["http://a.com/"], "link_patterns": ["/imovel/"]},
        {"source": "B", "name": "b", "municipality_id": 1, "source_order": 2, "has_map": True, "index_urls": ["http://b.com/"], "link_patterns": ["/imovel/"]},
        {"source": "C", "name": "c", "municipality_id": 2, "source_order": 3, "has_map": True, "index_urls": ["http://c.com/"], "link_patterns": ["/imovel/"]}])
    shared = '<a href="http://x.com/imovel/serra-1">x</a>'
    at = dt.datetime(2025, 1, 1)
    pages = _table(spark, FETCHED_PAGES, [
        {"page_id": i, "url": url, "html": html, "http_status": status, "fetched_at": at} for i, (url, html, status) in enumerate([
            ("http://a.com/", shared + '<a href="/imovel/serra-2">x</a><a href="/imovel/vale-3">other town</a>', 200), ("http://a.com/", shared, 200),
            ("http://a.com/", None, 500), ("http://b.com/", shared + "<a href='/imovel/serra-4'>x</a>", 200), ("http://b.com/about", shared, 200)])])
    rows = K.collection_summary(pages, agencies, _towns(spark), 10, 3).collect()
    assert {tuple(r) for r in rows} == {("A", 2, 2, 2, 10, 3), ("B", 1, 2, 1, 10, 3), ("C", 0, 0, 0, 10, 3)}


def test_repeated_snapshots_and_price_moves(spark):
    def seen(i, month, price, **more):
        return {"id": i, "source_url": "u", "collected_at": month and dt.datetime(2025, month, 1), "price_brl": price, "price_per_m2": price and price / 100} | more

    listings = _listings(spark, [seen(4, 1, 200_000.0), seen(2, 1, 200_000.0), seen(3, 2, 180_000.0), seen(5, 3, None), seen(6, 4, 1.0), seen(7, 5, 190_000.0, purpose="venda"),
                                 seen(8, None, 5000.0), {"id": 9, "source_url": ""}, {"id": 10, "source_url": ""}])
    repeats = {(r.first_id, r.source_url, r.repeats, tuple(r.repeat_ids)) for r in H.duplicate_snapshots(listings).collect()}
    assert repeats == {(2, "u", 1, (4,)), (9, "", 1, (10,))}
    history = H.listing_history(listings).collect()
    assert len(history) == 1
    r = history[0]
    assert (r.source_url, r.purpose, r.first_seen.month, r.last_seen.month, r.days_listed, r.snapshots) == ("u", "venda", 1, 5, 120, 5)
    assert (r.first_price, r.last_price, r.price_cuts, r.price_rises, r.change_pct) == (200_000.0, 190_000.0, 1, 1, -5.0)
