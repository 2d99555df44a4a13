"""Loading collected listings into the served properties, against the same merge on lists."""

import pytest

from quadra.operators import geocode as G
from quadra.operators.loading import LOCATION, REFRESHED, load_listings, numbered
from quadra.plans import updates
from quadra.sources import files
from quadra.sources.tables import PROPERTIES, Tables
from tests.helpers import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_merging_row_by_row(spark, scale, tmp_path):
    base, out = data_dir(scale), str(tmp_path / "properties")
    t = Tables(spark, base)
    newest = {}
    for r in G.geocode_listings(t.listings, t.municipalities).collect():
        age = (r.collected_at is not None, r.collected_at or 0, r.id)
        if r.source_url and (r.source_url not in newest or age > newest[r.source_url][0]):
            newest[r.source_url] = age, r
    served, expected, changes = {p.source_url for p in t.properties.collect()}, [], {"refreshed": 0, "added": 0, "unchanged": 0}
    for p in t.properties.collect():
        row, new = p.asDict(), newest.get(p.source_url, (None, None))[1]
        if new and new.collected_at and (p.collected_at is None or new.collected_at > p.collected_at):
            row |= {c: new[c] for c in REFRESHED} | ({c: new[c] for c in LOCATION} if new.latitude is not None else {})
            changes["refreshed"] += 1
        else:
            changes["unchanged"] += 1
        expected.append(row)
    added = [{"external_id": None, "source_url": u} | {c: new[c] for c in REFRESHED + LOCATION} for u, (_, new) in newest.items() if u not in served]

    loaded = updates.load_collected_listings(spark, base, out)
    rows = [r.asDict() for r in loaded.collect()]
    kept = {r["id"] for r in expected}
    assert len({r["id"] for r in rows if r["id"] not in kept}) == len(added) == len(rows) - len(expected)

    def same(found):
        return sorted(tuple(repr(r[c]) for c in PROPERTIES.fieldNames() if c in r) for r in found)

    assert same(r for r in rows if r["id"] in kept) == same(expected)
    assert same({k: v for k, v in r.items() if k != "id"} for r in rows if r["id"] not in kept) == same(added)
    assert files.current_version(spark, out)

    again = load_listings(loaded, G.geocode_listings(t.listings, t.municipalities))
    assert again.filter("change <> 'unchanged'").count() == 0
    assert_same_rows(again.drop("change").toPandas(), loaded.toPandas())


def test_new_numbers_are_consecutive(spark):
    rows = spark.range(1000).selectExpr("concat('u', id) AS url")
    assert sorted(r.n for r in numbered(rows, "url", 500, "n", buckets=16).collect()) == list(range(500, 1500))


def test_listings_are_geocoded_once(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.001"))
    G.geocode_listings(t.listings, t.municipalities).write.parquet(str(tmp_path / "geocoded"))
    loaded = load_listings(t.properties, spark.read.parquet(str(tmp_path / "geocoded")))
    assert not [f for f in loaded.inputFiles() if str(tmp_path) in f]
    assert loaded.filter("change = 'added'").count() > 0
