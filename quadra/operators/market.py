"""Neighborhood market reports over served properties.

Groups are always keyed by ``(municipality_id, neighborhood)`` because names
repeat across towns. Every row counts, repeated URLs included. Price
statistics only use the sane band of stored price per m².

Scale notes: counts, means and extremes are one hash aggregation with map-side
partial aggregation, so a hot neighborhood does not pile its rows on one task.
Exact medians come from per-value histograms shuffled by (group, value). Top-k
windows filter on a literal rank, so Spark applies a partial per-partition
group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadra.config import DEFAULT_PARAMS, Params
from quadra.functions.rounding import round_half_up
from quadra.operators.filters import filter_purpose, filter_sane_price, is_sane_price, market_of
from quadra.operators.quantiles import exact_quantiles

GROUP = ["municipality_id", "neighborhood"]

COMPARABLE_FIELDS = [
    "id", "external_id", "property_type", "price_brl", "area_m2", "price_per_m2",
    "source_url", "title", "collected_at",
]


def _round_money(c: Column) -> Column:
    return round_half_up(c, 2)


def _round_coord(c: Column) -> Column:
    return round_half_up(c, 6)


def _sane(params: Params) -> Column:
    pm2 = F.col("price_per_m2")
    return F.when(F.coalesce(is_sane_price(pm2, params), F.lit(False)), pm2)


def group_statistics(rows: DataFrame, keys: list[str], params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Per group: the report statistics, in output order.

    Counts, means and extremes are one hash aggregation; the two medians come
    from per-value histograms (see :func:`quadra.operators.quantiles.exact_quantiles`),
    so a group holding a large share of the rows never meets in one task.
    """
    sane_pm2 = _sane(params)
    simple = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"),
        F.count(sane_pm2).alias("n_com_m2"),
        F.avg(sane_pm2).alias("_mean"),
        F.min(sane_pm2).alias("_min"),
        F.max(sane_pm2).alias("_max"),
        F.avg("latitude").alias("_lat"),
        F.avg("longitude").alias("_lng"),
    )
    medians = exact_quantiles(rows, keys, {"pm2": sane_pm2, "area": F.col("area_m2")}, [0.5])
    medians = medians.select(*[F.col(k).alias(f"_m_{k}") for k in keys], "pm2_0", "area_0")
    # Grouping keys may be NULL (the all-types market), so match them null-safely.
    on = [simple[k].eqNullSafe(medians[f"_m_{k}"]) for k in keys]
    return simple.join(medians, on, "left").select(
        *keys, "total", "n_com_m2",
        _round_money(F.col("pm2_0")).alias("median_pm2"),
        _round_money(F.col("_mean")).alias("mean_pm2"),
        _round_money(F.col("_min")).alias("min_pm2"),
        _round_money(F.col("_max")).alias("max_pm2"),
        _round_money(F.col("area_0")).alias("median_area"),
        _round_coord(F.col("_lat")).alias("avg_lat"),
        _round_coord(F.col("_lng")).alias("avg_lng"),
    )


STATS_COLUMNS = [
    "total", "n_com_m2", "median_pm2", "mean_pm2", "min_pm2", "max_pm2",
    "median_area", "avg_lat", "avg_lng",
]


def neighborhood_stats(properties: DataFrame, purpose: str = "venda", property_type: str | None = None,
                       params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Price-per-m² statistics of every non-NULL neighborhood of every town."""
    rows = filter_purpose(properties, purpose).filter(F.col("neighborhood").isNotNull())
    if property_type:
        rows = rows.filter(F.col("property_type") == F.lit(property_type))
    return group_statistics(rows, GROUP, params)


def rank_by_total(stats: DataFrame, partition: list[str], name_col: str = "neighborhood",
                  total_col: str = "total") -> DataFrame:
    """Add ``rank``: position by total descending, then name, within ``partition``."""
    w = Window.partitionBy(*partition).orderBy(F.desc(total_col), F.asc(name_col))
    return stats.withColumn("rank", F.row_number().over(w))


def top_neighborhoods(properties: DataFrame, n: int = DEFAULT_PARAMS.free_neighborhoods,
                      purpose: str = "venda") -> DataFrame:
    """The ``n`` neighborhoods with most listings in each town."""
    counts = (
        filter_purpose(properties, purpose)
        .filter(F.col("neighborhood").isNotNull())
        .groupBy(*GROUP)
        .agg(F.count(F.lit(1)).alias("total"))
    )
    ranked = rank_by_total(counts, ["municipality_id"])
    return ranked.filter(F.col("rank") <= F.lit(n)).select(*GROUP, "rank", "total")


def valuation_form_neighborhoods(properties: DataFrame, n: int = DEFAULT_PARAMS.free_neighborhoods) -> DataFrame:
    """Per town and property type, and for all types (type NULL), the ``n`` sale
    neighborhoods with most listings."""
    rows = filter_purpose(properties, "venda").filter(F.col("neighborhood").isNotNull())
    types = F.when(F.col("property_type").isNull(), F.array(F.lit(None).cast("string"))).otherwise(
        F.array(F.col("property_type"), F.lit(None).cast("string"))
    )
    counts = (
        rows.select("municipality_id", "neighborhood", F.explode(types).alias("property_type"))
        .groupBy("municipality_id", "property_type", "neighborhood")
        .agg(F.count(F.lit(1)).alias("listings"))
    )
    ranked = rank_by_total(counts, ["municipality_id", "property_type"], total_col="listings")
    return ranked.filter(F.col("rank") <= F.lit(n)).select(
        "municipality_id", "property_type", "rank", "neighborhood", "listings"
    )


def recent_comparables(properties: DataFrame, k: int, purpose: str = "venda",
                       params: Params = DEFAULT_PARAMS) -> DataFrame:
    """The ``k`` newest rows of every neighborhood with a sane or unknown price per m².

    Order: newest ``collected_at`` first with undated rows before all, then
    higher price per m² with NULL last, then smaller ``id``.
    """
    rows = filter_sane_price(
        filter_purpose(properties, purpose).filter(F.col("neighborhood").isNotNull()),
        keep_null=True, params=params,
    )
    return _rank_comparables(rows, k)


def _rank_comparables(rows: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy(*GROUP).orderBy(
        F.col("collected_at").desc_nulls_first(),
        F.col("price_per_m2").desc_nulls_last(),
        F.col("id").asc(),
    )
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= F.lit(int(k)))
        .select(*GROUP, "rank", *COMPARABLE_FIELDS)
    )


def attach_comparables(stats: DataFrame, comparables: DataFrame) -> DataFrame:
    """Nest each group's ranked comparables as an array ordered by rank; none gives []."""
    nested = comparables.groupBy(*GROUP).agg(
        F.array_sort(F.collect_list(F.struct("rank", *COMPARABLE_FIELDS))).alias("comparables")
    )
    empty = F.array().cast(nested.schema["comparables"].dataType)
    return stats.join(nested, GROUP, "left").withColumn(
        "comparables", F.coalesce(F.col("comparables"), empty)
    )


def explore_neighborhoods(properties: DataFrame, purpose: str = "venda", property_type: str | None = None,
                          tier: str = "free", params: Params = DEFAULT_PARAMS) -> DataFrame:
    """The neighborhood explorer report of every town.

    Free tier: the top neighborhoods by listing count with their newest
    comparables; premium: every neighborhood with more comparables.
    """
    if tier not in params.comparables:
        raise ValueError(f"unknown tier {tier!r}")
    limited = tier == "free"
    k = params.comparables[tier]
    rows = filter_purpose(properties, purpose).filter(F.col("neighborhood").isNotNull())
    if property_type:
        rows = rows.filter(F.col("property_type") == F.lit(property_type))
    # Rank on plain counts first: the free tier then computes statistics and
    # comparables only for the few neighborhoods it returns per town.
    counts = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_n"))
    ranked = rank_by_total(counts, ["municipality_id"], total_col="_n").withColumn(
        "neighborhoods_total", F.count(F.lit(1)).over(Window.partitionBy("municipality_id"))
    )
    if limited:
        ranked = ranked.filter(F.col("rank") <= F.lit(params.free_neighborhoods))
        rows = rows.join(ranked.select(*GROUP), GROUP, "left_semi")
    stats = group_statistics(rows, GROUP, params).join(ranked.drop("_n"), GROUP)
    candidates = filter_sane_price(rows, keep_null=True, params=params)
    report = attach_comparables(stats, _rank_comparables(candidates, k))
    return report.select(
        *GROUP, "rank", *STATS_COLUMNS,
        (F.col("n_com_m2") < F.lit(params.min_sample)).alias("small_sample"),
        "neighborhoods_total",
        F.lit(limited).alias("limited"),
        "comparables",
    )


def explorer_summary(properties: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Header figures of the free sale report of every town."""
    rows = filter_purpose(properties, "venda").filter(F.col("neighborhood").isNotNull())
    stats = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("total"), F.count(_sane(params)).alias("n_com_m2"))
    ranked = rank_by_total(stats, ["municipality_id"])
    returned = F.col("rank") <= F.lit(params.free_neighborhoods)
    return ranked.groupBy("municipality_id").agg(
        F.count(F.lit(1)).alias("neighborhoods_total"),
        F.count_if(returned).alias("neighborhoods_returned"),
        F.lit(True).alias("limited"),
        F.coalesce(F.sum(F.when(returned, F.col("total"))), F.lit(0)).cast("long").alias("listings_returned"),
        F.count_if(returned & (F.col("n_com_m2") < F.lit(params.min_sample))).alias("small_samples"),
        F.lit(params.comparables["free"]).cast("int").alias("comparables_per_neighborhood"),
    )


def explore_all_markets(properties: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Neighborhood statistics for every town, for sale and rent, per property type
    and for all types together (property_type NULL), in one aggregation."""
    types = F.when(F.col("property_type").isNull(), F.array(F.lit(None).cast("string"))).otherwise(
        F.array(F.col("property_type"), F.lit(None).cast("string"))
    )
    rows = (
        properties.filter(F.col("neighborhood").isNotNull())
        .withColumn("market", market_of(F.col("purpose")))
        .filter(F.col("market").isNotNull())
        .withColumn("market_type", F.explode(types))
    )
    keys = ["municipality_id", "market", "market_type", "neighborhood"]
    stats = group_statistics(rows, keys, params)
    ranked = rank_by_total(stats, ["municipality_id", "market", "market_type"])
    return ranked.select(
        "municipality_id",
        F.col("market").alias("purpose"),
        F.col("market_type").alias("property_type"),
        "neighborhood", "rank", *STATS_COLUMNS,
    )


def neighborhood_map_layer(sale_stats: DataFrame) -> DataFrame:
    """Map markers of the premium sale report (statistics of every neighborhood
    over all sale listings): price class by the town's price range and marker
    size by listing count."""
    rows = sale_stats.filter(F.col("avg_lat").isNotNull() & F.col("avg_lng").isNotNull())
    town = Window.partitionBy("municipality_id")
    lo = F.min("median_pm2").over(town)
    hi = F.max("median_pm2").over(town)
    max_total = F.greatest(F.max("total").over(town), F.lit(1))
    price_class = F.when(
        F.col("median_pm2").isNull() | (hi == lo), F.lit(None).cast("int")
    ).otherwise(
        F.least(F.lit(3), F.floor(F.lit(4.0) * (F.col("median_pm2") - lo) / (hi - lo))).cast("int")
    )
    return rows.select(
        "municipality_id", "neighborhood", "avg_lat", "avg_lng", "median_pm2", "total",
        price_class.alias("price_class"),
        (F.lit(6.0) + F.lit(10.0) * F.sqrt(F.col("total") / max_total)).alias("marker_size"),
    )


def municipality_overview(municipalities: DataFrame, properties: DataFrame) -> DataFrame:
    """Every town with its served property count and distinct neighborhoods (0 when none)."""
    counts = properties.groupBy("municipality_id").agg(
        F.count(F.lit(1)).alias("property_count"),
        F.count_distinct("neighborhood").alias("neighborhood_count"),
    )
    joined = municipalities.join(
        counts, municipalities["id"] == counts["municipality_id"], "left"
    ).drop("municipality_id")
    return joined.select(
        "id", "name", "state", "region", "slug", "landmark_name", "landmark_lat", "landmark_lng",
        F.coalesce("property_count", F.lit(0)).cast("long").alias("property_count"),
        F.coalesce("neighborhood_count", F.lit(0)).cast("long").alias("neighborhood_count"),
    ).orderBy("name", "id")


def listing_count(properties: DataFrame) -> DataFrame:
    return properties.agg(F.count(F.lit(1)).alias("total_properties"))
