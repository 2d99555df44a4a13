"""How long offers stay on the market, with those still open counted as unfinished."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadra.config import STATUS_ERROR, STATUS_REMOVED
from quadra.operators.filters import market_of
from quadra.operators.history import listing_history
from quadra.operators.pages import failed_fetch

# Shares still open whose first day is reported.
SHARES = {"quarter_gone_days": 0.75, "half_gone_days": 0.5}


def sightings(listings: DataFrame, pages: DataFrame, extractions: DataFrame) -> DataFrame:
    """``url, at, gone``: every time a URL was seen open or gone. Failed fetches show neither."""
    shown = listings.filter((F.col("source_url") != "") & F.col("collected_at").isNotNull()).select(
        F.col("source_url").alias("url"), F.col("collected_at").alias("at"), F.lit(False).alias("gone"))
    fetched = pages.select("url", F.col("fetched_at").alias("at"), F.coalesce(failed_fetch(), F.lit("")).alias("status"))
    logged = extractions.select("url", F.col("extracted_at").alias("at"), "status")
    outcomes = fetched.unionByName(logged).filter((F.col("status") != STATUS_ERROR) & F.col("at").isNotNull())
    return shown.unionByName(outcomes.select("url", "at", (F.col("status") == STATUS_REMOVED).alias("gone")))


def offer_durations(listings: DataFrame, pages: DataFrame, extractions: DataFrame) -> DataFrame:
    """Per offer: its town, market, calendar days from first to last sight, and whether it ``closed``.

    An offer closes when it is first seen gone after it was last seen open.
    """
    offers = listing_history(listings).select(F.col("source_url").alias("url"), "municipality_id", market_of(F.col("purpose")).alias("purpose")).filter("purpose is not null")
    seen = sightings(listings, pages, extractions)
    opened = seen.filter(~F.col("gone")).groupBy("url").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    closings = seen.filter("gone").join(opened.select("url", "last"), "url").filter(F.col("at") > F.col("last")).groupBy("url").agg(F.min("at").alias("end"))
    spans = offers.join(opened, "url").join(closings, "url", "left")
    days = F.datediff(F.to_date(F.coalesce("end", "last")), F.to_date("first"))
    return spans.select("municipality_id", "purpose", days.alias("days"), F.col("end").isNotNull().alias("closed"))


def time_on_market(durations: DataFrame) -> DataFrame:
    """Offers, closings and the days until a quarter and half were gone, per town and market.

    The share still open is the Kaplan-Meier estimate. It only changes on days with
    closings, of which a market has no more than the collections span.
    """
    per_day = durations.groupBy("municipality_id", "purpose", "days").agg(F.count(F.lit(1)).alias("offers"), F.count_if("closed").alias("closed"))
    steps = per_day.groupBy("municipality_id", "purpose").agg(
        F.sum("offers").alias("offers"), F.sum("closed").alias("closed"),
        F.array_sort(F.collect_list(F.struct("days", F.col("offers").alias("n"), F.col("closed").alias("d")))).alias("steps"))

    def follow(state, step):
        share = state["share"] * (1 - step["d"] / state["open"])
        reached = [F.coalesce(state[name], F.when(share <= limit + 1e-9, step["days"])).alias(name) for name, limit in SHARES.items()]
        return F.struct(share.alias("share"), (state["open"] - step["n"]).alias("open"), *reached)

    start = F.struct(F.lit(1.0).alias("share"), F.col("offers").alias("open"), *[F.lit(None).cast("int").alias(name) for name in SHARES])
    return steps.withColumn("state", F.aggregate("steps", start, follow)).select("municipality_id", "purpose", "offers", "closed", *[f"state.{name}" for name in SHARES])
