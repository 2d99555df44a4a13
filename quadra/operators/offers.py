"""Properties that several agencies seem to offer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadra.config import DEFAULT_PARAMS, Params
from quadra.functions.geo import haversine_m, repaired_point, whole_metres
from quadra.operators.filters import is_sane_price

MARKET = ["municipality_id", "property_type", "purpose"]
# Cells are several times as wide as the reach of a match, so most offers look into few of them.
CELL_METRES, CELL_LOG = 500.0, 0.25


def current_offers(listings: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """The newest snapshot of each URL, where it has all that a comparison needs."""
    lat, lng = repaired_point(F.col("latitude"), F.col("longitude"))
    newest = listings.filter(F.col("source_url") != "").groupBy("source_url").agg(
        F.max(F.struct("collected_at", "id", "source", *MARKET, "area_m2", "price_per_m2", "latitude", "longitude")).alias("o")).select("source_url", "o.*")
    return newest.select("source_url", "source", *MARKET, "area_m2", "price_per_m2", lat.alias("lat"), lng.alias("lng")).filter(
        (F.col("area_m2") > 0) & ~F.isnan("area_m2") & is_sane_price(F.col("price_per_m2"), params)).dropna()


def cross_agency_matches(listings: DataFrame, tolerance: float = 0.05, max_metres: int = 100, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Pairs of offers by different agencies with nearly the same place, area and price per m².

    Offers are joined by cells of place (on the sphere, so that no latitude is special),
    area and price: one side stands in its own cell, the other looks into every cell
    within its reach. Each pair meets once, and no market is compared with itself whole.
    """
    offers = current_offers(listings, params)
    phi, lmb, radius = F.radians("lat"), F.radians("lng"), F.lit(params.earth_radius_m)
    log_reach = 1.01 * tolerance / (1 - tolerance)
    axes: dict[str, tuple[Column, float, float]] = {
        "x": (radius * F.cos(phi) * F.cos(lmb), max_metres + 1.0, CELL_METRES),
        "y": (radius * F.cos(phi) * F.sin(lmb), max_metres + 1.0, CELL_METRES),
        "z": (radius * F.sin(phi), max_metres + 1.0, CELL_METRES),
        "area": (F.log("area_m2"), log_reach, CELL_LOG),
        "price": (F.log("price_per_m2"), log_reach, CELL_LOG),
    }
    own = offers.select("*", *(F.floor(at / width).alias(f"cell_{name}") for name, (at, _, width) in axes.items()))
    looking = offers
    for name, (at, reach, width) in axes.items():
        looking = looking.withColumn(f"cell_{name}", F.explode(F.sequence(F.floor((at - reach) / width), F.floor((at + reach) / width))))
    a, b = looking.alias("a"), own.alias("b")

    def close(name: str) -> Column:
        one, other = F.col(f"a.{name}"), F.col(f"b.{name}")
        return F.abs(one - other) <= F.lit(tolerance) * F.greatest(one, other)

    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in (*MARKET, *(f"cell_{name}" for name in axes))]
    pairs = a.join(b, [*same, F.col("a.source_url") < F.col("b.source_url"), F.col("a.source") != F.col("b.source"), close("area_m2"), close("price_per_m2")])
    distance = whole_metres(haversine_m(F.col("a.lat"), F.col("a.lng"), F.col("b.lat"), F.col("b.lng"), params.earth_radius_m))
    return pairs.select(
        *(F.col(f"a.{c}") for c in MARKET), F.col("a.source_url").alias("url_a"), F.col("a.source").alias("source_a"),
        F.col("b.source_url").alias("url_b"), F.col("b.source").alias("source_b"), distance.alias("distance_m"),
    ).filter(F.col("distance_m") <= max_metres)
