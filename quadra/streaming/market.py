"""Price statistics of the offers now on the market, kept up to date while data arrives.

Snapshots of listings and fetches of their pages form one stream, whose state holds the
newest of each for every URL. When a batch changes an offer, the price it had is taken
from a stored table of price counts and its new price is added. The statistics of the
groups that changed follow from these counts; no other group and no old snapshot is
read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.config import DEFAULT_PARAMS, STATUS_ERROR, STATUS_REMOVED, Params
from quadra.functions.rounding import round_half_up
from quadra.operators.filters import is_sane_price, market_of
from quadra.operators.geocode import add_neighborhood_key
from quadra.operators.pages import failed_fetch
from quadra.operators.quantiles import exact_quantiles
from quadra.sources.tables import FETCHED_PAGES, LISTINGS
from quadra.streaming.incremental import file_stream
from quadra.streaming.merged import MergedTable, SummedTable

GROUP = ["municipality_id", "neighborhood", "purpose"]


def newest_offers(listings: DataFrame, pages: DataFrame) -> DataFrame:
    """Per URL: its newest snapshot and its newest fetch that was no error, either may be NULL."""
    snapshot = F.struct("collected_at", "id", "municipality_id", "neighborhood_raw", "purpose", "price_per_m2")
    shown = listings.filter(F.col("source_url") != "").select(F.col("source_url").alias("url"), snapshot.alias("listing"))
    fetched = pages.select("url", "fetched_at", "page_id", F.coalesce(failed_fetch(), F.lit("")).alias("status")).filter(F.col("status") != STATUS_ERROR)
    page = F.struct("fetched_at", "page_id", (F.col("status") == STATUS_REMOVED).alias("removed"))
    both = shown.unionByName(fetched.select("url", page.alias("page")), allowMissingColumns=True)
    return both.groupBy("url").agg(F.max("listing").alias("listing"), F.max("page").alias("page"))


def price_counts(offers: DataFrame, municipalities: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Offers on the market per group and price per m²; the price is NULL where it isn't sane.

    An offer whose page was found removed after its last snapshot is withdrawn.
    """
    gone = F.col("page.removed") & (F.col("listing.collected_at").isNull() | (F.col("page.fetched_at") > F.col("listing.collected_at")))
    open_offers = offers.filter(F.col("listing").isNotNull() & ~F.coalesce(gone, F.lit(False))).select("listing.*")
    price = F.col("price_per_m2")
    placed = add_neighborhood_key(open_offers, municipalities).select(
        "municipality_id", "neighborhood", market_of(F.col("purpose")).alias("purpose"), F.when(is_sane_price(price, params), price).alias("price_per_m2"))
    return placed.dropna(subset=["neighborhood", "purpose"]).groupBy(*GROUP, "price_per_m2").agg(F.count(F.lit(1)).alias("offers"))


def market_statistics(counts: DataFrame) -> DataFrame:
    """Offers and quartiles of every group of a table of price counts."""
    totals = counts.groupBy(*GROUP).agg(
        F.sum("offers").alias("offers"), F.coalesce(F.sum(F.when(F.col("price_per_m2").isNotNull(), F.col("offers"))), F.lit(0)).alias("n_com_m2"))
    quartiles = exact_quantiles(counts, GROUP, {"pm2": F.col("price_per_m2")}, [0.25, 0.5, 0.75], weight="offers")
    names = ("p25_pm2", "median_pm2", "p75_pm2")
    return totals.join(quartiles, GROUP, "left").select(*GROUP, "offers", "n_com_m2", *[round_half_up(F.col(f"pm2_{i}"), 2).alias(n) for i, n in enumerate(names)])


class CurrentMarket:
    """The tables of the current market in ``folder``: offers, price counts and the statistics served."""

    def __init__(self, spark: SparkSession, folder: str, municipalities: DataFrame, params: Params = DEFAULT_PARAMS):
        self.spark, self.folder, self.municipalities, self.params = spark, folder, municipalities, params
        offers = newest_offers(spark.createDataFrame([], LISTINGS), spark.createDataFrame([], FETCHED_PAGES))
        counts = price_counts(offers, municipalities, params)
        self.offers = MergedTable(spark, os.path.join(folder, "offers"), ["url"], offers.schema)
        self.counts = SummedTable(spark, os.path.join(folder, "price_counts"), [*GROUP, "price_per_m2"], counts.schema)
        self.served = MergedTable(spark, os.path.join(folder, "statistics"), GROUP, market_statistics(counts).schema)

    def update(self, changed: DataFrame, batch_id: int) -> None:
        """Take over one batch of changed offers.

        The offers are written last: until then, a replay finds them as they were before
        the batch and repeats the same steps.
        """
        if self.offers.holds(batch_id):
            return
        changed = changed.persist()
        before = self.offers.read(before=batch_id).join(changed.select("url"), "url", "left_semi")
        taken = price_counts(before, self.municipalities, self.params).withColumn("offers", -F.col("offers"))
        added = price_counts(changed, self.municipalities, self.params)
        difference = added.unionByName(taken).groupBy(*GROUP, "price_per_m2").agg(F.sum("offers").alias("offers")).filter("offers <> 0").persist()
        self.counts.write(difference, batch_id)

        groups = difference.select(*GROUP).distinct()
        statistics = market_statistics(self.counts.read().join(groups, GROUP, "left_semi"))
        # A group without offers is kept as such, so that it hides its earlier row.
        self.served.write(groups.join(statistics, GROUP, "left").fillna(0, ["offers", "n_com_m2"]), batch_id)
        self.offers.write(changed, batch_id)
        difference.unpersist()
        changed.unpersist()

    def statistics(self) -> DataFrame:
        """The statistics of every group that has offers."""
        return self.served.read().filter("offers > 0")

    def follow(self, listings: str, pages: str, checkpoint_dir: str, max_files_per_trigger: int | None = None):
        """Start a stream over both folders that stops when everything present is read."""
        sources = [file_stream(self.spark, path, schema, max_files_per_trigger) for path, schema in ((listings, LISTINGS), (pages, FETCHED_PAGES))]
        changes = newest_offers(*sources)
        writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(self.update)
        return writer.trigger(availableNow=True).start()
