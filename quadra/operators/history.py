"""How listings and their prices develop from one collection to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadra.config import DEFAULT_PARAMS, Params
from quadra.functions.rounding import round_half_up
from quadra.operators.filters import is_sane_price, market_of
from quadra.operators.geocode import add_neighborhood_key
from quadra.operators.quantiles import exact_quantiles


def duplicate_snapshots(listings: DataFrame) -> DataFrame:
    """Sets of rows that are equal in everything but ``id``: the smallest id and the others.

    Two NULLs count as equal; a later snapshot of the same content is no repeat.
    """
    content = [c for c in listings.columns if c != "id"]
    sets = listings.groupBy(*content).agg(F.sort_array(F.collect_list("id")).alias("ids")).filter(F.size("ids") > 1)
    return sets.select(
        F.get("ids", F.lit(0)).alias("first_id"), "source_url", "source", "municipality_id", "collected_at",
        (F.size("ids") - 1).cast("long").alias("repeats"),
        F.slice("ids", F.lit(2), F.size("ids")).alias("repeat_ids"),
    )


def listing_history(listings: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row per URL: when it was first and last collected, and how its asking price moved.

    Rows without a URL or collection time are left out. Only prices with a sane
    price per m² count; each is compared with the one before it. The window and the
    aggregation share one shuffle by URL.
    """
    in_order = Window.partitionBy("source_url").orderBy("collected_at", "id")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    price = F.when(is_sane_price(F.col("price_per_m2"), params), F.col("price_brl"))
    steps = (
        listings.filter((F.col("source_url") != "") & F.col("collected_at").isNotNull())
        .select("source_url", "collected_at", "id", "municipality_id", "property_type", "purpose", price.alias("price"))
        .withColumn("price_before", F.last("price", ignorenulls=True).over(earlier))
        .withColumn("collected_before", F.lag("collected_at").over(in_order))
    )
    priced = F.when(F.col("price").isNotNull(), F.struct("collected_at", "id", "price"))
    urls = steps.groupBy("source_url").agg(
        F.max(F.struct("collected_at", "id", "municipality_id", "property_type", "purpose")).alias("newest"),
        F.min("collected_at").alias("first_seen"),
        F.max("collected_at").alias("last_seen"),
        F.count_if(~F.col("collected_at").eqNullSafe(F.col("collected_before"))).alias("snapshots"),
        F.min(priced)["price"].alias("first_price"),
        F.max(priced)["price"].alias("last_price"),
        F.count_if(F.col("price") < F.col("price_before")).alias("price_cuts"),
        F.count_if(F.col("price") > F.col("price_before")).alias("price_rises"),
    )
    change = F.lit(100.0) * (F.col("last_price") - F.col("first_price")) / F.col("first_price")
    return urls.select(
        "source_url", "newest.municipality_id", "newest.property_type", "newest.purpose", "first_seen", "last_seen",
        F.datediff(F.to_date("last_seen"), F.to_date("first_seen")).alias("days_listed"),
        "snapshots", "first_price", "last_price", "price_cuts", "price_rises",
        F.when(F.col("first_price") != 0, change).alias("change_pct"),
    )


def price_trend(listings: DataFrame, municipalities: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Price per m² of every neighborhood by market and collection month.

    ``change_pct`` compares a month's median with that of the latest earlier month
    that has one. Every snapshot counts.
    """
    keys = ["municipality_id", "neighborhood", "purpose", "month"]
    pm2 = F.col("price_per_m2")
    rows = add_neighborhood_key(listings, municipalities).select(
        "municipality_id", "neighborhood", market_of(F.col("purpose")).alias("purpose"),
        F.trunc(F.to_date("collected_at"), "month").alias("month"),
        F.when(is_sane_price(pm2, params), pm2).alias("pm2"),
    ).dropna(subset=["neighborhood", "purpose", "month"])
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"), F.count("pm2").alias("n_com_m2"), F.avg("pm2").alias("mean"))
    medians = exact_quantiles(rows, keys, {"pm2": F.col("pm2")}, [0.5])
    earlier = Window.partitionBy("municipality_id", "neighborhood", "purpose").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = counts.join(medians, keys, "left").select(
        *keys, "total", "n_com_m2",
        round_half_up(F.col("pm2_0"), 2).alias("median_pm2"),
        round_half_up(F.col("mean"), 2).alias("mean_pm2"),
        (F.col("n_com_m2") < params.min_sample).alias("small_sample"),
    ).withColumn("before", F.last("median_pm2", ignorenulls=True).over(earlier))
    return months.withColumn("change_pct", F.lit(100.0) * (F.col("median_pm2") - F.col("before")) / F.col("before")).drop("before")
