"""Expected prices: better than the median of the type, blind to a listing's own price, and usable for new ones."""

import math

import pytest
from pyspark.sql import functions as F

from quadra.operators.expected_prices import WEIGHT, expected_price, learn_prices, price_gaps
from quadra.plans import valuation
from quadra.sources import files
from quadra.sources.tables import PROPERTIES, Tables
from tests.helpers import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_closer_than_the_median_of_the_type(spark, scale, tmp_path):
    t = Tables(spark, data_dir(scale))
    out = str(tmp_path / "model")
    got = valuation.learn_expected_prices(spark, data_dir(scale), out).toPandas()
    known = t.properties.toPandas().query("10 <= price_per_m2 <= 20000")
    assert sorted(got.id) == sorted(known.id) and (got.expected_pm2 > 0).all()
    types = known.property_type.fillna("?")
    usual = known.groupby(types).price_per_m2.transform("median")
    error = ((got.expected_pm2 - got.price_per_m2).abs() / got.price_per_m2).median()
    assert error < ((usual - known.price_per_m2).abs() / known.price_per_m2).median()
    urls = known[known.source_url.fillna("") != ""].merge(got[["id", "fold"]], on="id").groupby("source_url").fold.nunique()
    assert (urls == 1).all() and set(got.fold) == set(range(5))

    # A new listing of an unseen type in an unseen place still gets a price from the saved model.
    new = t.properties.limit(1).withColumn("property_type", F.lit("castle")).withColumn("municipality_id", F.lit(-1))
    assert expected_price(new, spark.read.parquet(files.current_version(spark, out).path)).first()["expected_pm2"] > 0


def test_own_prices_change_nothing(spark):
    properties = Tables(spark, data_dir("sf0.01")).properties
    before = price_gaps(properties, learn_prices(properties)).filter("fold = 2").select("id", "fold", "expected_pm2")
    fold = before.select("id").withColumn("mine", F.lit(True))
    changed = properties.join(fold, "id", "left").withColumn(
        "price_per_m2", F.when(F.col("mine"), F.lit(20010.0) - F.col("price_per_m2")).otherwise(F.col("price_per_m2"))).select(*PROPERTIES.fieldNames())
    after = price_gaps(changed, learn_prices(changed)).filter("fold = 2").select("id", "fold", "expected_pm2")
    assert {tuple(r) for r in before.collect()} == {tuple(r) for r in after.collect()}


def test_means_are_drawn_towards_the_level_above(spark):
    def row(i, kind, price):
        return tuple({"id": i, "municipality_id": 1, "property_type": kind, "price_per_m2": price, "source_url": "one"}.get(c) for c in PROPERTIES.fieldNames())

    learned = spark.createDataFrame([row(1, "casa", 100.0), row(2, "terreno", 1000.0)], PROPERTIES)
    everything = (math.log(100) + math.log(1000)) / 2
    expected = everything
    for _ in range(4):  # type, market, town and neighborhood each hold the one row
        expected = (math.log(100) + WEIGHT * expected) / (1 + WEIGHT)
    found = expected_price(learned.filter("id = 1"), learn_prices(learned)).first()
    assert math.isclose(found["expected_pm2"], math.exp(expected), rel_tol=1e-6)
    # Both rows share a URL and so a fold: nothing is left to judge them by.
    assert [r.expected_pm2 for r in price_gaps(learned, learn_prices(learned)).collect()] == [None, None]
    assert price_gaps(learned.limit(0), learn_prices(learned.limit(0))).count() == 0
