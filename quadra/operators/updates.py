"""Keyed updates expressed as joins that return a new table version.

Parquet has no in-place update, so an update is a left join of the target to
one deduplicated update row per key; the output has exactly the target's
rows. Rows whose key is NULL or empty can never match, so they bypass the
join instead of all hashing to one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadra.config import DEFAULT_PARAMS, STATUS_OK, Params
from quadra.functions.geo import haversine_m, whole_metres


def _usable(key: Column) -> Column:
    return key.isNotNull() & (key != "")


def latest_per_key(df: DataFrame, key: str, order: str, fields: list[str]) -> DataFrame:
    """Per ``key``, the row with the greatest ``order``: one hash aggregation."""
    best = F.max(F.struct(order, *[f for f in fields if f != order]))
    return df.groupBy(key).agg(best.alias("_b")).select(key, *[F.col(f"_b.{f}").alias(f) for f in fields])


def keyed_update(target: DataFrame, updates: DataFrame, target_key: str, update_key: str,
                 assignments: dict[str, Column], applies: Column | None = None) -> DataFrame:
    """Left-join ``target`` to ``updates`` (unique per key) and overwrite the
    columns in ``assignments`` on matched rows; other rows keep their values.

    ``assignments`` map target column names to expressions over update columns.
    Matched rows for which ``applies`` is not true also keep their values.
    ``_updated`` tells which rows were overwritten.
    """
    cols = target.columns
    marked = updates.withColumn("_matched", F.lit(True))
    keyed = target.filter(_usable(F.col(target_key)))
    unkeyed = target.filter(~_usable(F.col(target_key)) | F.col(target_key).isNull())
    j = keyed.join(marked, keyed[target_key] == marked[update_key], "left")
    matched = F.coalesce(F.col("_matched") & (F.lit(True) if applies is None else applies), F.lit(False))
    out_cols = [
        F.when(matched, assignments[c]).otherwise(keyed[c]).alias(c) if c in assignments else keyed[c]
        for c in cols
    ]
    updated = j.select(*out_cols, matched.alias("_updated"))
    return updated.unionByName(unkeyed.withColumn("_updated", F.lit(False)))


def coordinate_updates(extractions: DataFrame) -> DataFrame:
    """Successful extractions with both coordinates; per URL the greatest seq wins."""
    ok = extractions.filter(
        (F.col("status") == STATUS_OK) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & _usable(F.col("url"))
    )
    return latest_per_key(ok, "url", "seq", ["seq", "latitude", "longitude"]).select(
        F.col("url").alias("_u_url"), F.col("latitude").alias("_u_lat"), F.col("longitude").alias("_u_lng")
    )


def _landmarks(municipalities: DataFrame) -> DataFrame:
    # Fixed dimension table: one row per town.
    return F.broadcast(municipalities.select(
        F.col("id").alias("_lm_town"), F.col("landmark_lat").alias("_lm_lat"), F.col("landmark_lng").alias("_lm_lng")
    ))


def apply_coordinates(listings: DataFrame, extractions: DataFrame, municipalities: DataFrame,
                      params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Write successful extraction points and landmark distances onto every
    snapshot of the URL. Adds ``_updated``."""
    updates = coordinate_updates(extractions)
    with_lm = listings.join(_landmarks(municipalities), F.col("municipality_id") == F.col("_lm_town"), "left")
    dist = whole_metres(haversine_m(F.col("_u_lat"), F.col("_u_lng"), F.col("_lm_lat"), F.col("_lm_lng"),
                                    params.earth_radius_m))
    out = keyed_update(
        with_lm, updates, "source_url", "_u_url",
        {"latitude": F.col("_u_lat"), "longitude": F.col("_u_lng"), "distance_to_landmark_m": dist},
    )
    return out.select(*listings.columns, "_updated")


def update_audit(listings: DataFrame, extractions: DataFrame, applied: DataFrame) -> DataFrame:
    """Audit of applying coordinates: updates, rows updated, unmatched updates and
    coverage after the update, in one row."""
    updates = coordinate_updates(extractions)
    urls = listings.filter(_usable(F.col("source_url"))).select(F.col("source_url").alias("_u_url")).distinct()
    unmatched = updates.join(urls, "_u_url", "left_anti")
    tagged = (
        updates.select(F.lit("u").alias("_t"))
        .unionByName(unmatched.select(F.lit("x").alias("_t")))
    ).agg(
        F.count_if(F.col("_t") == "u").alias("updates"),
        F.count_if(F.col("_t") == "x").alias("unmatched_updates"),
    )
    after = applied.agg(
        F.count_if(F.col("_updated")).alias("rows_updated"),
        F.count_if(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("rows_with_coordinates"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("rows_without_coordinates"),
        F.count_distinct("neighborhood_raw").alias("distinct_neighborhoods"),
        F.count_if(F.col("neighborhood_raw").isNull()).alias("null_neighborhoods"),
    )
    u = tagged.first()
    return after.select(
        F.lit(u["updates"]).cast("long").alias("updates"), "rows_updated",
        F.lit(u["unmatched_updates"]).cast("long").alias("unmatched_updates"),
        "rows_with_coordinates", "rows_without_coordinates", "distinct_neighborhoods", "null_neighborhoods",
    )


def point_sources(geocoded: DataFrame) -> DataFrame:
    """Geocoded rows with a latitude and a URL; per URL the greatest id wins."""
    rows = geocoded.filter(F.col("latitude").isNotNull() & _usable(F.col("source_url")))
    return latest_per_key(rows, "source_url", "id", ["id", "latitude", "longitude", "distance_to_landmark_m"]).select(
        F.col("source_url").alias("_g_url"), F.col("latitude").alias("_g_lat"), F.col("longitude").alias("_g_lng"),
        F.col("distance_to_landmark_m").alias("_g_dist"),
    )


def key_sources(geocoded: DataFrame) -> DataFrame:
    """Geocoded rows with a URL; per URL the greatest id wins, NULL keys included."""
    rows = geocoded.filter(_usable(F.col("source_url")))
    return latest_per_key(rows, "source_url", "id", ["id", "neighborhood"]).select(
        F.col("source_url").alias("_g_url"), F.col("neighborhood").alias("_g_key")
    )


def sync_coordinates(properties: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Copy geocoded points and whole-metre distances onto properties by URL. Adds ``_updated``."""
    return keyed_update(
        properties, point_sources(geocoded), "source_url", "_g_url",
        {"latitude": F.col("_g_lat"), "longitude": F.col("_g_lng"),
         "distance_to_landmark_m": F.col("_g_dist").cast("long")},
    ).select(*properties.columns, "_updated")


def sync_neighborhoods(properties: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Copy the neighborhood key onto properties by URL; a NULL key overwrites. Adds ``_updated``."""
    return keyed_update(
        properties, key_sources(geocoded), "source_url", "_g_url", {"neighborhood": F.col("_g_key")},
    ).select(*properties.columns, "_updated")


def sync_audit(properties: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Rows matched and source URLs unmatched for both syncs, and neighborhood
    counts before and after the key sync, in one row."""
    urls = properties.filter(_usable(F.col("source_url"))).select(F.col("source_url").alias("_g_url")).distinct()
    point_unmatched = point_sources(geocoded).join(urls, "_g_url", "left_anti").count()
    key_unmatched = key_sources(geocoded).join(urls, "_g_url", "left_anti").count()
    points = sync_coordinates(properties, geocoded).agg(F.count_if("_updated").alias("point_rows_updated"))
    keyed = sync_neighborhoods(properties, geocoded)
    after = keyed.agg(
        F.count_if("_updated").alias("key_rows_matched"),
        F.count_distinct("neighborhood").alias("distinct_after"),
        F.count_if(F.col("neighborhood").isNull()).alias("null_after"),
    ).first()
    before = properties.agg(F.count_distinct("neighborhood").alias("distinct_before")).first()
    return points.select(
        "point_rows_updated",
        F.lit(point_unmatched).cast("long").alias("point_urls_unmatched"),
        F.lit(after["key_rows_matched"]).cast("long").alias("key_rows_matched"),
        F.lit(key_unmatched).cast("long").alias("key_urls_unmatched"),
        F.lit(before["distinct_before"]).cast("long").alias("distinct_before"),
        F.lit(after["distinct_after"]).cast("long").alias("distinct_after"),
        F.lit(after["null_after"]).cast("long").alias("null_after"),
    )
