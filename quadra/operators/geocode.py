"""Geocoding of raw listings without a geocoding service.

Each listing gets a neighborhood key, its own repaired point when it has one,
otherwise the median point of its key, and a check of its own point against
the median point of its key's other listings.

Municipalities (a fixed table with one row per town) are broadcast. Medians
come from per-value histograms (see :mod:`quadra.operators.quantiles`), so a
neighborhood holding a large share of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadra.config import (
    CHECK_NA, CHECK_NO, CHECK_YES, DEFAULT_PARAMS, PRECISION_CENTROID, PRECISION_NONE, PRECISION_OWN, Params,
)
from quadra.functions.geo import haversine_m, repaired_point, whole_metres
from quadra.functions.text import add_neighborhood_key as add_key_column
from quadra.operators.joins import left_join_on_present_keys
from quadra.operators.quantiles import leave_one_out, order_statistics
from quadra.sources.files import shared_dir

KEY = ["municipality_id", "neighborhood"]


def _towns(municipalities: DataFrame) -> DataFrame:
    # A fixed dimension table (one row per town): safe to broadcast.
    return F.broadcast(
        municipalities.select(
            F.col("id").alias("_town_id"), F.col("name").alias("_town_name"), F.col("state").alias("_town_state"),
            F.col("landmark_lat").alias("_landmark_lat"), F.col("landmark_lng").alias("_landmark_lng"),
        )
    )


def with_town(listings: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Attach the town's name, state and landmark (``_town_*``, ``_landmark_*``)."""
    return listings.join(_towns(municipalities), listings["municipality_id"] == F.col("_town_id"), "left").drop(
        "_town_id"
    )


def _drop_town(df: DataFrame) -> DataFrame:
    return df.drop("_town_name", "_town_state", "_landmark_lat", "_landmark_lng")


def add_neighborhood_key(listings: DataFrame, municipalities: DataFrame, out: str = "neighborhood") -> DataFrame:
    """Add the cleaned key of ``neighborhood_raw`` for the listing's town."""
    t = with_town(listings, municipalities)
    return _drop_town(add_key_column(t, "neighborhood_raw", "_town_name", "_town_state", out))


def add_repaired_point(df: DataFrame, lat_out: str = "own_lat", lng_out: str = "own_lng") -> DataFrame:
    rlat, rlng = repaired_point(F.col("latitude"), F.col("longitude"))
    return df.withColumn(lat_out, rlat).withColumn(lng_out, rlng)


def repair_coordinates(listings: DataFrame) -> DataFrame:
    rlat, rlng = repaired_point(F.col("latitude"), F.col("longitude"))
    return listings.select("id", rlat.alias("latitude"), rlng.alias("longitude"))


def landmark_distance(lat, lng, params: Params = DEFAULT_PARAMS):
    """Whole metres from (lat, lng) to the attached town landmark; NULL when either is missing."""
    return whole_metres(haversine_m(lat, lng, F.col("_landmark_lat"), F.col("_landmark_lng"), params.earth_radius_m))


def landmark_distances(listings: DataFrame, municipalities: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    t = add_repaired_point(with_town(listings.select("id", "municipality_id", "latitude", "longitude"), municipalities))
    return t.select("id", landmark_distance(F.col("own_lat"), F.col("own_lng"), params).alias("distance_to_landmark_m"))


def keyed_points(listings: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Listings with ``neighborhood`` key and repaired ``own_lat``/``own_lng``."""
    return add_repaired_point(add_neighborhood_key(listings, municipalities))


def point_pool(keyed: DataFrame) -> DataFrame:
    """Distinct points of rows with a key and their own point, as ``(municipality_id,
    neighborhood, own_lat, own_lng, rows)``.

    The centroids, the per-value ranks and the point checks all read this
    narrow table, so it is checkpointed once in the session's shared
    checkpoint folder instead of re-reading and re-cleaning the listings for
    each of them.
    """
    shared_dir(keyed.sparkSession)
    pts = keyed.filter(F.col("own_lat").isNotNull()).groupBy(*KEY, "own_lat", "own_lng")
    # Rows without a key count as none. A filter on the key itself would run before the
    # grouping and clean every name a second time.
    return pts.agg(F.count("neighborhood").alias("rows")).filter("rows > 0").checkpoint(eager=True)


def _pool(points: DataFrame) -> DataFrame:
    """Both axes of the point pool as (key, axis, value, rows)."""
    return points.select(
        *KEY, "rows",
        F.explode(F.array(
            F.struct(F.lit("lat").alias("axis"), F.col("own_lat").alias("v")),
            F.struct(F.lit("lng").alias("axis"), F.col("own_lng").alias("v")),
        )).alias("_p"),
    ).select(*KEY, "_p.axis", "_p.v", "rows")


# Coordinates have 7 decimals, so a large neighborhood can hold very many
# distinct values; ranking runs per 0.0001 degree bucket (about 11 m) and per
# group over occupied buckets, which bounds every window.
COORDINATE_BUCKET_DEG = 0.0001


def _axis_statistics(points: DataFrame):
    """Histogram statistics of both axes of every key in one pass over the point pool."""
    return order_statistics(_pool(points), KEY + ["axis"], "v", COORDINATE_BUCKET_DEG, "rows")


def _centroids_from(per_group: DataFrame) -> DataFrame:
    return per_group.groupBy(*KEY).agg(
        F.max("n").alias("n_points"),
        F.max(F.when(F.col("axis") == "lat", F.col("median"))).alias("centroid_lat"),
        F.max(F.when(F.col("axis") == "lng", F.col("median"))).alias("centroid_lng"),
    )


def neighborhood_centroids(keyed: DataFrame, points: DataFrame | None = None) -> DataFrame:
    """Interpolated medians of latitude and longitude per key, from rows with their own point."""
    _, per_group = _axis_statistics(points if points is not None else point_pool(keyed))
    return _centroids_from(per_group)


def _point_checks(points: DataFrame, per_value: DataFrame, per_group: DataFrame,
                  params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Per distinct (key, own point): distance to the medians of the key's other rows.

    The leave-one-out median of an axis only depends on the row's value on
    that axis, so the distance is computed once per distinct point.
    """
    loo = leave_one_out(per_value, per_group, KEY + ["axis"], "v", "peer")
    peer_lat = loo.filter(F.col("axis") == "lat").select(*KEY, F.col("v").alias("own_lat"), F.col("peer").alias("peer_lat"))
    peer_lng = loo.filter(F.col("axis") == "lng").select(*KEY, F.col("v").alias("own_lng"), F.col("peer").alias("peer_lng"))
    j = points.join(peer_lat, KEY + ["own_lat"]).join(peer_lng, KEY + ["own_lng"])
    dist = whole_metres(haversine_m(F.col("own_lat"), F.col("own_lng"), F.col("peer_lat"), F.col("peer_lng"),
                                    params.earth_radius_m))
    return j.select(*KEY, "own_lat", "own_lng", dist.alias("distance_to_centroid_m"))


def impute(keyed: DataFrame, centroids: DataFrame) -> DataFrame:
    """Final point: own point, else the key's centroid, else none; with ``precision_level``."""
    return _with_final_point(left_join_on_present_keys(keyed, centroids.select(*KEY, "centroid_lat", "centroid_lng"), KEY))


def _with_final_point(j: DataFrame) -> DataFrame:
    own = F.col("own_lat").isNotNull()
    has_centroid = F.col("centroid_lat").isNotNull()
    return (
        j.withColumn("final_lat", F.when(own, F.col("own_lat")).otherwise(F.col("centroid_lat")))
        .withColumn("final_lng", F.when(own, F.col("own_lng")).otherwise(F.col("centroid_lng")))
        .withColumn(
            "precision_level",
            F.when(own, F.lit(PRECISION_OWN)).when(has_centroid, F.lit(PRECISION_CENTROID)).otherwise(F.lit(PRECISION_NONE)),
        )
    )


def _with_centroid_or_check(keyed: DataFrame, centroids: DataFrame, checks: DataFrame) -> DataFrame:
    """Add the centroid to rows without their own point and ``distance_to_centroid_m`` to the others.

    No row needs both, so one join, and one shuffle of the wide listings, serves all.
    """
    place = ["_located", "_lat", "_lng"]
    own = F.col("own_lat").isNotNull()
    placed = keyed.withColumns({"_located": own, "_lat": F.when(own, F.col("own_lat")).otherwise(0.0), "_lng": F.when(own, F.col("own_lng")).otherwise(0.0)})
    checked = checks.select(*KEY, F.lit(True).alias("_located"), F.col("own_lat").alias("_lat"), F.col("own_lng").alias("_lng"), "distance_to_centroid_m")
    central = centroids.select(*KEY, F.lit(False).alias("_located"), F.lit(0.0).alias("_lat"), F.lit(0.0).alias("_lng"), "centroid_lat", "centroid_lng")
    return left_join_on_present_keys(placed, checked.unionByName(central, allowMissingColumns=True), KEY + place).drop(*place)


def with_neighborhood_check(keyed: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Add ``distance_to_centroid_m``: for rows with their own point and a key, the
    distance to the median point of the key's other rows (NULL without a peer)."""
    points = point_pool(keyed)
    per_value, per_group = _axis_statistics(points)
    checks = _point_checks(points, per_value, per_group, params)
    return left_join_on_present_keys(keyed, checks, KEY + ["own_lat", "own_lng"])


def neighborhood_check(keyed: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Per listing id with its own point and a key: ``distance_to_centroid_m``."""
    return with_neighborhood_check(keyed, params).filter(
        F.col("neighborhood").isNotNull() & F.col("own_lat").isNotNull()
    ).select("id", "distance_to_centroid_m")


def check_label(distance, params: Params = DEFAULT_PARAMS):
    return (
        F.when(distance.isNull(), F.lit(CHECK_NA))
        .when(distance <= F.lit(params.mismatch_threshold_m), F.lit(CHECK_YES))
        .otherwise(F.lit(CHECK_NO))
    )


def geocode_listings(listings: DataFrame, municipalities: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """The geocoded listings table: every listing column, the key, the final
    point, its precision, the neighborhood check and the landmark distance.

    The key statistics come from one histogram pass over both axes; each
    listing then takes its key's centroid or its point's check in one join.
    """
    keyed = keyed_points(listings, municipalities)
    points = point_pool(keyed)
    per_value, per_group = _axis_statistics(points)
    centroids = _centroids_from(per_group)
    checks = _point_checks(points, per_value, per_group, params)
    located = with_town(_with_final_point(_with_centroid_or_check(keyed, centroids, checks)), municipalities)
    return located.select(
        "id", "municipality_id", "property_type", "purpose", "neighborhood_original", "neighborhood_raw",
        "price_brl", "area_m2", "price_per_m2", "bedrooms", "source", "source_url", "collected_at", "title",
        F.col("final_lat").alias("latitude"), F.col("final_lng").alias("longitude"),
        landmark_distance(F.col("final_lat"), F.col("final_lng"), params).alias("distance_to_landmark_m"),
        "neighborhood", "precision_level", "distance_to_centroid_m",
        check_label(F.col("distance_to_centroid_m"), params).alias("neighborhood_check"),
    )


def backfill_coordinates(listings: DataFrame, municipalities: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Store the key's centroid and landmark distance on rows with no usable point;
    rows with a usable point keep every stored value, raw scale included."""
    keyed = keyed_points(listings, municipalities)
    centroids = neighborhood_centroids(keyed)
    j = with_town(left_join_on_present_keys(keyed, centroids.select(*KEY, "centroid_lat", "centroid_lng"), KEY),
                  municipalities)
    usable = F.col("own_lat").isNotNull()
    fill = ~usable & F.col("centroid_lat").isNotNull()
    return j.select(
        "id", "municipality_id", "property_type", "purpose", "neighborhood_original", "neighborhood_raw",
        "price_brl", "area_m2", "price_per_m2", "bedrooms", "source", "source_url", "collected_at", "title",
        F.when(fill, F.col("centroid_lat")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(fill, F.col("centroid_lng")).otherwise(F.col("longitude")).alias("longitude"),
        F.when(fill, landmark_distance(F.col("centroid_lat"), F.col("centroid_lng"), params))
        .otherwise(F.col("distance_to_landmark_m")).alias("distance_to_landmark_m"),
        F.when(usable, F.lit(PRECISION_OWN)).when(fill, F.lit(PRECISION_CENTROID))
        .otherwise(F.lit(PRECISION_NONE)).alias("precision_level"),
    )


def _summary_aggregates():
    located = F.count_if(F.col("latitude").isNotNull())
    rows = F.count(F.lit(1))
    return [
        rows.alias("rows"),
        F.count_distinct(F.when(F.col("neighborhood").isNotNull(), F.struct(*KEY))).alias("distinct_keys"),
        F.count_distinct(
            F.when(F.col("neighborhood").isNotNull() & (F.col("precision_level") == PRECISION_OWN), F.struct(*KEY))
        ).alias("keys_with_point"),
        located.alias("located_rows"),
        F.when(rows == 0, F.lit(0.0)).otherwise(F.bround(F.lit(100.0) * located / rows, 1)).alias("located_pct"),
        F.count_if(F.col("precision_level") == PRECISION_OWN).alias("rows_address_original"),
        F.count_if(F.col("precision_level") == PRECISION_CENTROID).alias("rows_neighborhood_centroid"),
        F.count_if(F.col("precision_level") == PRECISION_NONE).alias("rows_none"),
        F.count_if(F.col("neighborhood_check") == CHECK_NO).alias("mismatches"),
    ]


def geocode_summary(geocoded: DataFrame) -> DataFrame:
    """One row summarizing a geocoding run."""
    return geocoded.agg(*_summary_aggregates())


def geocode_summary_by_town(geocoded: DataFrame) -> DataFrame:
    return geocoded.groupBy("municipality_id").agg(*_summary_aggregates())


def neighborhood_key_map(listings: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Each distinct raw spelling per town with its key, row count and distinct URLs."""
    spellings = listings.groupBy("municipality_id", "neighborhood_raw").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("source_url").alias("urls")
    )
    keyed = add_neighborhood_key(spellings, municipalities)
    return keyed.select("municipality_id", "neighborhood_raw", "neighborhood", "rows", "urls")
