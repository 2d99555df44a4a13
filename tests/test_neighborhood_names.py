"""Suggested merges and inferred neighborhoods against comparing everything with everything."""

import math
import re
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest

from quadra.operators import geocode as G
from quadra.operators.nearest_names import nearest_named_points
from quadra.plans import geocode
from quadra.sources.tables import LISTINGS, MUNICIPALITIES, Tables
from tests.helpers import assert_same_rows, data_dir


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def _merges_by_hand(rows):
    towns, out = defaultdict(Counter), []
    for town, key in rows:
        if key is not None:
            towns[town][key] += 1
    for town, counts in towns.items():
        folded = {k: "".join(c for c in unicodedata.normalize("NFD", k) if unicodedata.category(c) != "Mn") for k in counts}
        letters = {k: Counter(f) for k, f in folded.items()}
        ranked = sorted(counts, key=lambda k: (counts[k], k), reverse=True)
        for i, key in enumerate(ranked):
            for other in ranked[:i]:
                a, b = folded[key], folded[other]
                if abs(len(a) - len(b)) > 2 or max((letters[key] - letters[other]).total(), (letters[other] - letters[key]).total()) > 2 or re.sub("[^0-9]", "", a) != re.sub("[^0-9]", "", b):
                    continue
                edits = _edits(a, b)
                if edits == 0 or (edits <= 2 and 6 * edits <= min(len(a), len(b))):
                    out.append((town, key, other, edits, counts[key], counts[other]))
                    break
    return pd.DataFrame(out, columns=["municipality_id", "neighborhood", "suggested", "edits", "key_rows", "suggested_rows"])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merges_equal_comparing_all_keys(spark, scale):
    keys = geocode.normalize_neighborhood_keys(spark, data_dir(scale)).select("municipality_id", "neighborhood").collect()
    assert_same_rows(geocode.suggest_neighborhood_merges(spark, data_dir(scale)).toPandas(), _merges_by_hand(keys))


def test_merges_of_invented_names(spark):
    """Names made up for the test: repeats of letters, accents, digits, and edits at the limits."""
    base = ["JARDIM AMERICA", "JARDIM AMÉRICA", "JARDIM AMERICAS", "JARDN AMERICA", "SÃO", "SAO", "SAOS", "VILA 12", "VILA 21", "VILA 12A", "AAAAAAAAAAAA", "AAAAAAAAAA",
            "ABABABABABAB", "BABABABABABA", "CENTRO", "CENTRA", "CENTR", "SANTA FELICIDADE", "SANTA FELICIDAED", "X" * 300, "X" * 299 + "Y", "PORTO", "PORTA"]
    names = [n for i, n in enumerate(base) for _ in range(i % 4 + 1)]
    rows = [tuple({"id": i, "municipality_id": 1, "neighborhood_raw": n}.get(c) for c in LISTINGS.fieldNames()) for i, n in enumerate(names)]
    towns = spark.createDataFrame([tuple({"id": 1, "name": "T", "state": "PR"}.get(c) for c in MUNICIPALITIES.fieldNames())], MUNICIPALITIES)
    listings = spark.createDataFrame(rows, LISTINGS)
    keys = [(1, r.neighborhood) for r in G.add_neighborhood_key(listings, towns).collect()]
    expected = _merges_by_hand(keys)
    assert_same_rows(geocode.similar_names.suggest_merges(listings, towns).toPandas(), expected)
    assert len(expected) >= 8


def _metres(a, b):
    (lat1, lng1), (lat2, lng2) = a, b
    h = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(math.radians(lng2 - lng1) / 2) ** 2
    return round(2 * 6371000 * math.asin(min(1, math.sqrt(h))))


def _nearest_by_hand(points, named):
    out = []
    for town, lat, lng in points:
        near = min(((_metres((lat, lng), (n.lat, n.lng)), n.id, n.neighborhood) for n in named if n.municipality_id == town), default=(9e9,))
        out.append((town, lat, lng, *((near[2], near[1], near[0]) if near[0] <= 5000 else (None, None, None))))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_inferred_neighborhoods_equal_a_full_search(spark, scale):
    t = Tables(spark, data_dir(scale))
    checks = {r.id: r.neighborhood_check for r in geocode.validate_neighborhoods(spark, data_dir(scale)).collect()}
    rows = [r for r in G.keyed_points(t.listings, t.municipalities).selectExpr("id", "municipality_id", "neighborhood", "own_lat AS lat", "own_lng AS lng").collect() if r.lat is not None]
    named, unnamed = [r for r in rows if r.neighborhood is not None and checks[r.id] != "NAO"], [r for r in rows if r.neighborhood is None]
    found = _nearest_by_hand([(r.municipality_id, r.lat, r.lng) for r in unnamed], named)
    expected = pd.DataFrame([(r.id, r.municipality_id, *f[3:]) for r, f in zip(unnamed, found)], columns=["id", "municipality_id", "neighborhood", "neighbor_id", "distance_m"])
    assert_same_rows(geocode.infer_missing_neighborhoods(spark, data_dir(scale)).toPandas(), expected)


def test_a_dense_block_and_the_far_side_of_the_globe(spark):
    dense = [(i, 1, f"N{i % 5}", -25.5 + (i % 40) * 1e-5, -53.1 + (i // 40) * 1e-5) for i in range(1200)]
    named = spark.createDataFrame(dense + [(5000, 1, "EAST", 10.0, 179.999), (5001, 2, "OTHER", -25.5, -53.1)], "id long, municipality_id int, neighborhood string, lat double, lng double")
    points = [(1, -25.5 + k * 0.003, -53.1 + k * 0.004) for k in range(-12, 13)] + [(1, 10.0, -179.999), (3, 0.0, 0.0)]
    got = nearest_named_points(spark.createDataFrame(points, "municipality_id int, lat double, lng double"), named).collect()
    assert {tuple(r) for r in got} == {f for f in _nearest_by_hand(points, named.collect()) if f[3] is not None}
    assert len(got) >= 20


def test_far_cells_are_dropped_before_any_shuffle(spark):
    named = spark.createDataFrame([(1, 1, "A", -25.5, -53.1)], "id long, municipality_id int, neighborhood string, lat double, lng double")
    found = nearest_named_points(named.select("municipality_id", "lat", "lng"), named)
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()
    assert [r.distance_m for r in found.collect()] == [0]
