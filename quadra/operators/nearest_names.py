"""Neighborhoods for listings that show only a street: that of the closest listing.

Distinct points with a neighborhood form nested grid cells, each with the smallest box
around its points. The cells that a point without one lies in itself tell how far away its
closest neighbor can be at most. With that bound it descends from the coarse cells to the
fine ones and keeps only those whose box begins within it. So a dense part of town is never
compared point by point, every level is an equi-join, and few cells are kept for a point
however many points there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadra.config import CHECK_NO, DEFAULT_PARAMS, Params
from quadra.functions.geo import haversine_m, whole_metres
from quadra.operators.geocode import check_label, keyed_points, with_neighborhood_check
from quadra.sources.files import shared_dir

# Cells per degree at each level, from about 11 km to 11 m. Each halves the one before,
# so that the smallest cell around a point that is not empty gives a close bound.
LEVELS = tuple(10 << k for k in range(11))
# The descent takes two levels at once.
DESCENT = LEVELS[::2]
MAX_DISTANCE_M = 5000


def _box() -> Column:
    return F.struct(F.min("lat").alias("south"), F.max("lat").alias("north"), F.min("lng").alias("west"), F.max("lng").alias("east")).alias("box")


def _cell(lat: Column, lng: Column, per_degree: int) -> Column:
    return F.struct(F.floor(lat * per_degree).alias("y"), F.floor(lng * per_degree).alias("x"))


def _box_distances(lat: Column, lng: Column, box: Column, radius_m: float) -> tuple[Column, Column]:
    """Least and greatest distance in metres from a point to the points of a latitude and longitude box."""
    def half_sine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    def gap(v: Column, low: Column, high: Column) -> tuple[Column, Column]:
        return F.greatest(low - v, v - high, F.lit(0.0)), F.greatest(F.abs(v - low), F.abs(v - high))

    near_lat, far_lat = gap(lat, box["south"], box["north"])
    near_lng, far_lng = gap(lng, box["west"], box["east"])
    # Beyond half the globe, points come closer again.
    around = far_lng > 180
    least_lng = F.when(around, F.least(half_sine(near_lng), half_sine(far_lng))).otherwise(half_sine(near_lng))
    most_lng = F.when(around, 1.0).otherwise(half_sine(far_lng))
    south, north = F.cos(F.radians(box["south"])), F.cos(F.radians(box["north"]))
    widest = F.when((box["south"] <= 0) & (box["north"] >= 0), 1.0).otherwise(F.greatest(south, north))
    here = F.cos(F.radians(lat))

    def metres(a: Column) -> Column:
        return 2 * radius_m * F.asin(F.sqrt(F.least(a, F.lit(1.0))))

    return metres(half_sine(near_lat) + here * F.least(south, north) * least_lng), metres(half_sine(far_lat) + here * widest * most_lng)


def _farthest(points: DataFrame, places: DataFrame, params: Params) -> DataFrame:
    """``points`` with ``farthest``, a distance within which their closest place lies if it is in reach."""
    town = "municipality_id"
    levels = F.explode(F.array(*[F.struct(F.lit(n).alias("level"), _cell(F.col("lat"), F.col("lng"), n).alias("cell")) for n in LEVELS])).alias("own")
    cells = places.select(town, "lat", "lng", levels).groupBy(town, "own").agg(_box())
    _, most = _box_distances(F.col("lat"), F.col("lng"), F.col("box"), params.earth_radius_m)
    around = points.select(town, "lat", "lng", levels).join(cells, [town, "own"], "left").withColumn("most", most)
    # The coarsest cell keeps points whose own cells are all empty.
    bounded = around.filter(F.col("most").isNotNull() | (F.col("own.level") == LEVELS[0]))
    return bounded.groupBy(town, "lat", "lng").agg(F.least(F.min("most"), F.lit(float(MAX_DISTANCE_M))).alias("farthest"))


def nearest_named_points(points: DataFrame, named: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """The closest row of ``named`` within reach of each distinct point of the same town.

    ``points`` has ``municipality_id, lat, lng``; ``named`` also ``id`` and ``neighborhood``.
    Distances are rounded to whole metres; of equally close rows the smallest id counts.
    """
    town = "municipality_id"
    # Rows at one point are equally far from everywhere, so its smallest id stands for all.
    places = named.groupBy(town, "lat", "lng").agg(F.min(F.struct("id", "neighborhood")).alias("row")).checkpoint()
    reached = _farthest(points.distinct(), places, params).checkpoint()
    for above, per_degree in zip((None, *DESCENT), DESCENT):
        own = _cell(F.col("lat"), F.col("lng"), per_degree).alias("inner")
        outer = [_cell(F.col("lat"), F.col("lng"), above).alias("cell")] if above else []
        keys = [town, "cell"] if above else [town]
        cells = places.select(town, *outer, own, "lat", "lng").groupBy(*keys, "inner").agg(_box())
        least, _ = _box_distances(F.col("lat"), F.col("lng"), F.col("box"), params.earth_radius_m)
        # A metre more, since distances are rounded before they are compared.
        reached = reached.join(cells, keys).filter(least <= F.col("farthest") + 1).select(town, "lat", "lng", "farthest", F.col("inner").alias("cell"))
    finest = places.select(town, _cell(F.col("lat"), F.col("lng"), DESCENT[-1]).alias("cell"), F.col("lat").alias("_lat"), F.col("lng").alias("_lng"), "row")
    distance = whole_metres(haversine_m(F.col("lat"), F.col("lng"), F.col("_lat"), F.col("_lng"), params.earth_radius_m))
    found = reached.join(finest, [town, "cell"]).withColumn("distance_m", distance).filter(F.col("distance_m") <= MAX_DISTANCE_M)
    best = found.groupBy(town, "lat", "lng").agg(F.min(F.struct("distance_m", "row")).alias("best"))
    return best.select(town, "lat", "lng", F.col("best.row.neighborhood").alias("neighborhood"), F.col("best.row.id").alias("neighbor_id"), "best.distance_m")


def infer_neighborhoods(listings: DataFrame, municipalities: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Every listing with a point but no neighborhood key, with the neighborhood of the closest one.

    Listings that lie far from the others of their own neighborhood pass on no name, and
    neither do inferred ones.
    """
    shared_dir(listings.sparkSession)
    checked = with_neighborhood_check(keyed_points(listings, municipalities), params).filter(F.col("own_lat").isNotNull()).select(
        "id", "municipality_id", "neighborhood", F.col("own_lat").alias("lat"), F.col("own_lng").alias("lng"),
        check_label(F.col("distance_to_centroid_m"), params).alias("check")).checkpoint()
    unnamed = checked.filter(F.col("neighborhood").isNull()).select("id", "municipality_id", "lat", "lng")
    named = checked.filter(F.col("neighborhood").isNotNull() & (F.col("check") != CHECK_NO))
    nearest = nearest_named_points(unnamed.drop("id"), named, params)
    return unnamed.join(nearest, ["municipality_id", "lat", "lng"], "left").select("id", "municipality_id", "neighborhood", "neighbor_id", "distance_m")
