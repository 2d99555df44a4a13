"""Hand-derived answers on small invented rows, one case per documented rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quadra.operators import geocode as G
from quadra.operators import links as K
from quadra.operators import market as M
from quadra.operators import pages as X
from quadra.operators import quality as Q
from quadra.operators import updates as U
from quadra.operators import valuation as V
from quadra.sources.tables import (AGENCIES, EXTRACTION_LOG, FETCHED_PAGES, LINK_LOG, LISTINGS, MUNICIPALITIES,
                                   PROPERTIES, VALUATION_REQUESTS)

TOWN = [(1, "Dois Vizinhos", "PR", "Sudoeste", "dois-vizinhos", "Parque", -25.7322852, -53.0776012),
        (2, "Vazia", "PR", "Sudoeste", "vazia", None, None, None)]


def props(spark, rows):
    """Invented served properties: (id, neighborhood, purpose, area_m2, price_per_m2)."""
    base = dt.datetime(2025, 1, 1)
    full = [(i, f"EXT-{i}", 1, "casa", purpose, hood, None if pm2 is None or area is None else pm2 * area, area, pm2,
             f"https://example.test/casa-{i}", f"Casa {i}", base + dt.timedelta(days=i), None, None, None)
            for i, hood, purpose, area, pm2 in rows]
    return spark.createDataFrame(full, PROPERTIES)


MARKET = [
    (1, "CENTRO", "venda", 100.0, 1000.0),
    (2, "CENTRO", "venda", 120.0, 2000.0),
    (3, "CENTRO", "venda-e-locacao", 140.0, 3000.0),
    (4, "CENTRO", "venda", 160.0, 4000.0),
    (5, "CENTRO", "venda", 500.0, 5.0),
    (6, "CENTRO", "venda", None, None),
    (7, "NORTE", "venda", 200.0, 5000.0),
    (8, None, "venda", 300.0, 6000.0),
    (9, "NORTE", "locacao", 80.0, 20.0),
]


@pytest.fixture(scope="module")
def market(spark):
    return props(spark, MARKET)


def test_sale_stats(market):
    row = M.neighborhood_stats(market, "venda").filter("neighborhood = 'CENTRO'").first()
    assert (row.total, row.n_com_m2, row.median_pm2, row.mean_pm2, row.min_pm2, row.max_pm2, row.median_area) == (
        6, 4, 2500.0, 2500.0, 1000.0, 4000.0, 140.0)


def test_rent_stats_take_only_rentals(market):
    rows = M.neighborhood_stats(market, "locacao").collect()
    assert [(r.neighborhood, r.total) for r in rows] == [("NORTE", 1)]


def test_recent_comparables_order(market):
    rows = M.recent_comparables(market, 3).filter("neighborhood = 'CENTRO'").orderBy("rank").collect()
    assert [r.id for r in rows] == [6, 4, 3]


def test_undated_rows_rank_newest(spark):
    df = props(spark, [(1, "A", "venda", 100.0, 1000.0), (2, "A", "venda", 100.0, 900.0)]).withColumn(
        "collected_at", F.when(F.col("id") == 2, F.lit(None)).otherwise(F.col("collected_at")))
    assert [r.id for r in M.recent_comparables(df, 2).orderBy("rank").collect()] == [2, 1]


def test_explore_free_and_premium(market):
    free = M.explore_neighborhoods(market, "venda", tier="free").orderBy("rank").collect()
    assert [(r.neighborhood, r.rank, r.limited, r.neighborhoods_total) for r in free] == [
        ("CENTRO", 1, True, 2), ("NORTE", 2, True, 2)]
    assert [c.id for c in free[0].comparables] == [6, 4, 3]
    assert free[1].small_sample is True
    premium = M.explore_neighborhoods(market, "venda", tier="premium").orderBy("rank").collect()
    assert [len(r.comparables) for r in premium] == [5, 1] and premium[0].limited is False


def _requests(spark, rows):
    """Invented valuation requests: (request_id, municipality_id, type, neighborhood, area, tier)."""
    return spark.createDataFrame([(*r, dt.datetime(2026, 1, 1)) for r in rows], VALUATION_REQUESTS)


def test_estimates(spark, market):
    reqs = V.validate_requests(_requests(spark, [
        (1, 1, "casa", "CENTRO", 100.0, None),
        (2, 1, "casa", "NORTE", 100.0, "free"),
        (3, 1, "casa", None, 100.0, "premium"),
        (4, 1, "casa", "CENTRO", 0.0, "free"),
        (5, 1, "sitio", "CENTRO", 100.0, "free"),
        (6, 1, "casa", "", 100.0, "PREMIUM"),
    ]))
    got = {r.request_id: r for r in V.estimate_prices(reqs, market).collect()}
    assert (got[1].basis_level, got[1].sample_size, got[1].estimated_price, got[1].low, got[1].high) == (
        "neighborhood", 4, 250000.0, 175000.0, 325000.0)
    assert (got[2].basis_level, got[2].sample_size, got[2].estimated_price, got[2].low, got[2].high) == (
        "municipality_type", 7, 300000.0, 150000.0, 450000.0)
    assert got[2].basis.startswith("tipo no municipio")
    assert (got[3].basis, got[3].estimated_price) == ("bairro", 300000.0)
    assert got[4].status == "invalid_request" and got[6].status == "invalid_request"
    assert (got[5].status, got[5].sample_size) == ("no_comparables", 0)
    for r in got.values():
        if r.status == "ok":
            assert r.low <= r.estimated_price <= r.high


def test_nearest_comparables_null_neighborhood_first(spark, market):
    reqs = V.validate_requests(_requests(spark, [(1, 1, "casa", "CENTRO", 100.0, "free")]))
    rows = V.nearest_comparables(reqs, market).orderBy("rank").collect()
    assert [r.id for r in rows] == [8, 1, 2]


def _bruteforce_nearest(pool, req):
    def cls(h):
        return 0 if h is None else (1 if h == (req["key"] or "") else 2)
    ranked = sorted(pool, key=lambda p: (cls(p[1]), abs((p[2] or 0.0) - req["area"]), p[0]))
    return [p[0] for p in ranked[:req["k"]]]


def test_nearest_comparables_bruteforce_with_ties(spark):
    # Invented pool with repeated areas, NULL areas and NULL neighborhoods.
    rows = []
    for i in range(1, 121):
        hood = [None, "A", "B", "C", ""][i % 5]
        area = None if i % 17 == 0 else float((i * 7) % 13 * 10)
        rows.append((i, hood, "venda", area, 1000.0 + i))
    pool = props(spark, rows)
    reqs_rows = [(j, 1, "casa", [None, "A", "B", "Z", ""][j % 5], float(j * 9 % 140), ["free", "premium"][j % 2])
                 for j in range(1, 41)]
    reqs = V.validate_requests(_requests(spark, reqs_rows))
    got = {}
    for r in V.nearest_comparables(reqs, pool).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.id))
    plain = [(i, h, a) for i, h, _, a, _ in rows]
    for j, _, _, hood, area, tier in reqs_rows:
        expected = _bruteforce_nearest(plain, {"key": hood, "area": area, "k": 10 if tier == "premium" else 3})
        assert [i for _, i in sorted(got[j])] == expected, j


def test_quality_counts(market):
    r = Q.data_quality_check(market).first()
    assert (r.total, r.outliers, r.with_neighborhood, r.pct_neighborhood, r.sane_price, r.pct_sane_price,
            r.distinct_neighborhoods) == (9, 1, 8, 88, 7, 77, 2)


def test_municipality_overview_empty_town(spark, market):
    towns = spark.createDataFrame(TOWN, MUNICIPALITIES)
    rows = {r.id: r for r in M.municipality_overview(towns, market).collect()}
    assert (rows[1].property_count, rows[1].neighborhood_count) == (9, 2)
    assert (rows[2].property_count, rows[2].neighborhood_count) == (0, 0)


KEYS = [
    ("Rua das Flores 12, Centro", "CENTRO"), ("Centro - Dois Vizinhos - PR", "CENTRO"), ("- Centro", "CENTRO"),
    ("Loteamento  Bela   Vista", "BELA VISTA"), ("Bairro Residencial Sol", "RESIDENCIAL SOL"),
    ("Km 3, Linha São Pedro", "LINHA SÃO PEDRO"), ("RUA DAS FLORES 12", None), ("Av. Brasil", None),
    ("Linha São Pedro", None), ("Centro,", None), ("", None), (None, None),
    ("Centro, Dois Vizinhos - PR", "DOIS VIZINHOS - PR"), ("PR 281", "PR 281"), ("PR-4 km 12", None),
    ("  centro\t", "CENTRO"), ("Centro - dois vizinhos - pr ", "CENTRO"), ("Conj. Habitacional", "HABITACIONAL"),
]


def _listing(i, raw=None, lat=None, lng=None, url=None, town=1):
    return (i, town, "casa", "venda", raw, raw, 100000.0, 100.0, 1000.0, 2, "SRC", url, dt.datetime(2025, 1, 1),
            f"Casa {i}", lat, lng, None)


def test_neighborhood_keys(spark):
    towns = spark.createDataFrame(TOWN, MUNICIPALITIES)
    listings = spark.createDataFrame([_listing(i, raw) for i, (raw, _) in enumerate(KEYS)], LISTINGS)
    got = {r.id: r.neighborhood for r in G.add_neighborhood_key(listings, towns).collect()}
    assert [got[i] for i in range(len(KEYS))] == [k for _, k in KEYS]


def test_repair(spark):
    cases = [((-257357044.0, -530776012.0), (-25.7357044, -53.0776012)), ((0.0, -53.07), (None, None)),
             ((-25.73, None), (None, None)), ((90.0, 180.0), (9.0, 18.0)),
             ((-8500000.0, -1234567.0), (-85.0, -123.4567)), ((float("nan"), -53.0), (None, None)),
             ((float("inf"), -53.0), (None, None))]
    listings = spark.createDataFrame([_listing(i, "X", *ll) for i, (ll, _) in enumerate(cases)], LISTINGS)
    got = {r.id: (r.latitude, r.longitude) for r in G.repair_coordinates(listings).collect()}
    assert [got[i] for i in range(len(cases))] == [e for _, e in cases]


def test_landmark_distance(spark):
    towns = spark.createDataFrame(TOWN, MUNICIPALITIES)
    lat0, lng0 = -25.7322852, -53.0776012
    listings = spark.createDataFrame([_listing(1, "X", lat0 - 0.01, lng0), _listing(2, "X", lat0, lng0 + 0.01),
                                      _listing(3, "X", lat0, lng0, town=2)], LISTINGS)
    got = {r.id: r.distance_to_landmark_m for r in G.landmark_distances(listings, towns).collect()}
    assert got == {1: 1112, 2: 1002, 3: None}


def test_leave_one_out_and_imputation(spark):
    towns = spark.createDataFrame(TOWN, MUNICIPALITIES)
    rows = [_listing(1, "Centro", -25.73, -53.0), _listing(2, "Centro", -25.74, -53.0),
            _listing(3, "Centro", -25.75, -53.0), _listing(4, "Centro", -25.90, -53.0),
            _listing(5, "Centro"), _listing(6, "Sozinho", -25.7, -53.1), _listing(7, "Ninguem")]
    out = {r.id: r for r in G.geocode_listings(spark.createDataFrame(rows, LISTINGS), towns).collect()}
    assert [(out[i].distance_to_centroid_m, out[i].neighborhood_check) for i in (1, 2, 3, 4)] == [
        (2224, "SIM"), (1112, "SIM"), (1112, "SIM"), (17791, "NAO")]
    assert (out[5].latitude, out[5].precision_level, out[5].neighborhood_check) == (
        pytest.approx(-25.745), "neighborhood_centroid", "NA")
    assert (out[6].precision_level, out[6].neighborhood_check) == ("address_original", "NA")
    assert (out[7].precision_level, out[7].neighborhood_check, out[7].latitude) == ("none", "NA", None)


def _page(i, html, status=200, url=None):
    return (i, url or f"https://example.test/p{i}", "SRC", html, status, dt.datetime(2025, 1, 1) + dt.timedelta(seconds=i))


PAGES = [
    ('<iframe src="m?lat=-25.73&amp;lng=-53.07">', "ok", (-25.73, -53.07)),
    ("<script>map.setView([-25.73, -53.07], 15)</script>", "ok", (-25.73, -53.07)),
    ("L.marker([-25.73,-53.07])", "ok", (-25.73, -53.07)),
    ("embed!3d-25.73!4d-53.07", "ok", (-25.73, -53.07)),
    ('<div data-lat="-25.73" data-lng="-53.07">', "ok", (-25.73, -53.07)),
    ("a?lat=0.0&lng=0.0 then setView([-25.6, -53.2]", "ok", (-25.6, -53.2)),
    ("a?lat=-23.55&lng=-46.63 then setView([-25.6, -53.2]", "fora_da_regiao", (-23.55, -46.63)),
    ("setView([-25, -53]", "sem_mapa", (None, None)),
    ('<div data-lat="-25.73" data-lon="-53.07">', "sem_mapa", (None, None)),
]


def test_classify_pages(spark):
    rows = [_page(i, h) for i, (h, _, _) in enumerate(PAGES)]
    rows += [_page(100, None, 404), _page(101, None, 410), _page(102, None, 500), _page(103, None, 0)]
    got = {r.page_id: r for r in X.classify_pages(spark.createDataFrame(rows, FETCHED_PAGES)).collect()}
    for i, (_, status, point) in enumerate(PAGES):
        assert (got[i].status, (got[i].latitude, got[i].longitude)) == (status, point), i
    assert [got[i].status for i in (100, 101, 102, 103)] == ["removido", "removido", "erro", "erro"]


def test_pending_retries_errors(spark):
    targets = spark.createDataFrame([("a", 1, "S"), ("b", 2, "S"), ("c", 3, "S")], "url string, id long, source string")
    log = spark.createDataFrame([(1, 1, "S", "a", None, None, "ok", 200, dt.datetime(2025, 1, 1)),
                                 (2, 2, "S", "b", None, None, "erro", 500, dt.datetime(2025, 1, 1))], EXTRACTION_LOG)
    assert sorted(r.url for r in X.pending_urls(targets, log).collect()) == ["b", "c"]


AGENCY = [("SRC", "Agency", 1, 1, True, ["https://www.src.test/"], ["/imovel/venda/"]),
          ("OTHER", "Other", 1, 2, True, ["https://www.src.test/"], ["/imovel/"])]


def test_links_discovery(spark):
    html = ('<a href="/imovel/venda/casa/dois-vizinhos/casa-123">x</a>'
            "<a href='/imovel/venda/casa/dois-vizinhos/casa-123'>again</a>"
            "<a href=/IMOVEL/VENDA/casa/dois-vizinhos/casa-77>upper</a>"
            '<a href="//cdn.src.test/imovel/venda/x/dois-vizinhos/apto-9">proto</a>'
            '<a href="/imovel/venda/casa/outra-cidade/casa-5">other town</a>'
            '<!-- <a href="/imovel/venda/casa/dois-vizinhos/casa-999">old</a> -->'
            '<script>var s = "<a href=\'/imovel/venda/casa/dois-vizinhos/casa-888\'>";</script>'
            '<a href="../imovel/venda/casa/dois-vizinhos/casa-55?a=1&amp;b=2">dots</a>')
    pages = spark.createDataFrame([_page(1, html, url="https://www.src.test/")], FETCHED_PAGES)
    agencies = spark.createDataFrame(AGENCY, AGENCIES)
    towns = spark.createDataFrame(TOWN, MUNICIPALITIES)
    got = {r.url: r for r in K.discover_listing_links(pages, agencies, towns).collect()}
    assert set(got) == {
        "https://www.src.test/imovel/venda/casa/dois-vizinhos/casa-123",
        "https://www.src.test/IMOVEL/VENDA/casa/dois-vizinhos/casa-77",
        "https://cdn.src.test/imovel/venda/x/dois-vizinhos/apto-9",
        "https://www.src.test/imovel/venda/casa/dois-vizinhos/casa-55?a=1&b=2",
    }
    one = got["https://www.src.test/imovel/venda/casa/dois-vizinhos/casa-123"]
    assert (one.source, one.listing_ref, one.status, one.collected_on) == (
        "SRC", "123", "pendente_extracao", dt.date(2026, 12, 31))


def test_register_links_priority(spark):
    agencies = spark.createDataFrame(AGENCY, AGENCIES)
    links = spark.createDataFrame([(1, "u/a-1", "OTHER", None, "", dt.date(2025, 1, 1)),
                                   (2, "u/a-1", "SRC", None, "", dt.date(2025, 1, 1)),
                                   (3, "u/b-2", "ZZZ", None, "", dt.date(2025, 1, 1)),
                                   (4, "u/b-2", None, None, "", dt.date(2025, 1, 1)),
                                   (5, "u/c", None, None, "", dt.date(2025, 1, 1))], LINK_LOG)
    got = {r.url: (r.source, r.listing_ref) for r in K.register_links(links, agencies).collect()}
    assert got == {"u/a-1": ("SRC", "1"), "u/b-2": ("ZZZ", "2"), "u/c": (None, "c")}


def test_merge_keeps_primary_repeats(spark):
    primary = spark.createDataFrame([(1, 1, "S", "a", None, None, "ok", 200, dt.datetime(2025, 1, 1)),
                                     (2, 1, "S", "a", None, None, "ok", 200, dt.datetime(2025, 1, 1))], EXTRACTION_LOG)
    secondary = spark.createDataFrame([(7, "a", "S", None, "p", dt.date(2025, 1, 1)),
                                       (9, "b", "S", "r9", "p", dt.date(2025, 1, 2)),
                                       (8, "b", "S", "r8", "p", dt.date(2025, 1, 3))], LINK_LOG)
    out = K.merge_collections(primary, secondary).collect()
    assert len(out) == 3 and out[0].__fields__ == K.MERGED_COLUMNS
    added = [r for r in out if r.url == "b"]
    assert [(r.seq, r.listing_ref) for r in added] == [(8, "r8")]


def test_apply_coordinates_and_syncs(spark):
    towns = spark.createDataFrame(TOWN, MUNICIPALITIES)
    listings = spark.createDataFrame([_listing(1, "X", url="u1"), _listing(2, "X", url="u1"),
                                      _listing(3, "X", -25.0, -53.0, url=None), _listing(4, "X", url="")], LISTINGS)
    log = spark.createDataFrame([(1, 1, "S", "u1", -25.70, -53.07, "ok", 200, dt.datetime(2025, 1, 1)),
                                 (2, 1, "S", "u1", -25.71, -53.08, "ok", 200, dt.datetime(2025, 1, 2)),
                                 (3, 9, "S", "zz", -25.7, -53.0, "ok", 200, dt.datetime(2025, 1, 2))], EXTRACTION_LOG)
    applied = U.apply_coordinates(listings, log, towns)
    got = {r.id: r for r in applied.collect()}
    assert (got[1].latitude, got[2].longitude, got[1]._updated, got[3]._updated) == (-25.71, -53.08, True, False)
    assert got[3].latitude == -25.0 and got[4]._updated is False
    audit = U.update_audit(listings, log, applied).first()
    assert (audit.updates, audit.rows_updated, audit.unmatched_updates) == (2, 2, 1)
    # Syncing keys: a NULL key overwrites; syncing points never writes NULL.
    served = props(spark, [(10, "OLD", "venda", 100.0, 1000.0)]).withColumn("source_url", F.lit("u1"))
    geocoded = spark.createDataFrame(
        [(5, "u1", None, None, None, None)],
        "id long, source_url string, latitude double, longitude double, distance_to_landmark_m long, "
        "neighborhood string")
    assert U.sync_neighborhoods(served, geocoded).first().neighborhood is None
    assert U.sync_coordinates(served, geocoded).first()._updated is False


def test_profile_pages_classes(spark):
    # Invented index pages: listing cards, a search form only, nothing, and a failed fetch.
    easy = ('<title>Imobiliária &amp; Cia</title><div class="card-imovel"><a href="/imovel/1">x</a></div>'
            '<a href="/imovel/1">dup</a><a href="/IMOVEL/2">y</a><!-- <form> --><script>fetch("/x")</script>')
    medium = '<form action="/busca"><select name="t"></select><input name="q"></form><script>var API = 1;</script>'
    hard = "<p>nothing here</p>"
    agencies = spark.createDataFrame(
        [("SRC", "Agency", 1, 1, True, [f"https://www.src.test/{i}" for i in range(5)], ["/imovel/"])], AGENCIES)
    pages = spark.createDataFrame([
        _page(1, easy, url="https://www.src.test/0"), _page(2, medium, url="https://www.src.test/1"),
        _page(3, hard, url="https://www.src.test/2"), _page(4, None, 0, url="https://www.src.test/3"),
        _page(5, None, 503, url="https://www.src.test/4"), _page(6, easy, url="https://elsewhere.test/"),
    ], FETCHED_PAGES)
    got = {r.page_id: r for r in K.profile_pages(pages, agencies).collect()}
    assert set(got) == {1, 2, 3, 4}
    e = got[1]
    assert (e.difficulty, e.title, e.containers, e.links, e.example_links, e.form_controls, e.api_hint) == (
        "easy", "Imobiliária & Cia", 1, 2, ["/IMOVEL/2", "/imovel/1"], 0, True)
    assert (got[2].difficulty, got[2].form_controls, got[2].api_hint, got[2].title) == ("medium", 3, True, "?")
    assert (got[3].difficulty, got[3].api_hint) == ("hard", False)
    assert (got[4].difficulty, got[4].html_length, got[4].title) == ("error", None, None)
    summary = {r.difficulty: r.pages for r in K.profile_summary(K.profile_pages(pages, agencies)).collect()}
    assert summary == {"easy": 1, "medium": 1, "hard": 1, "error": 1}
