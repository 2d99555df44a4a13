import math
import random

from quadra.operators.offers import cross_agency_matches

SCHEMA = ("id long, source_url string, source string, municipality_id int, property_type string, purpose string, "
          "area_m2 double, price_per_m2 double, latitude double, longitude double, collected_at timestamp_ntz")


def _metres(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, x[8:10])) for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return round(2 * 6371000 * math.asin(math.sqrt(h)))


def test_matches_equal_all_pairs(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, "", *[f"u{i}"] * 20]), rng.choice(["a", "b", None]), 1, rng.choice(["casa", "casa", None]), "venda",
             rng.choice([None, 0.0, *[round(rng.uniform(90, 110), 1)] * 20]), rng.choice([5.0, *[round(rng.uniform(950, 1050), 1)] * 20]),
             round(-25.7 + rng.uniform(0, 0.004), 7), round(-53.05 + rng.uniform(0, 0.004), 7), None) for i in range(700)]
    rows += [(1000 + i, f"u{i}", "a", 1, "casa", "venda", 500.0, 1000.0, -25.7, -53.05, None) for i in range(20)]  # newer snapshots
    newest = {r[1]: r for r in rows if r[1]}
    usable = [r for r in newest.values() if None not in r[:10] and r[6] > 0 and 10 <= r[7] <= 20000]
    expected = {(a[1], b[1], _metres(a, b)) for a in usable for b in usable
                if a[1] < b[1] and a[2] != b[2] and _metres(a, b) <= 100 and all(abs(a[k] - b[k]) <= 0.05 * max(a[k], b[k]) for k in (6, 7))}
    found = [(r.url_a, r.url_b, r.distance_m) for r in cross_agency_matches(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 100
