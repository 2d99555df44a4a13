"""Market report jobs over the served properties of every town."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadra.config import DEFAULT_PARAMS
from quadra.operators import market as M
from quadra.operators.filters import filter_market, filter_purpose, filter_sane_price
from quadra.sources.tables import Tables


def neighborhood_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale price-per-m² statistics of every neighborhood of every town."""
    return M.neighborhood_stats(Tables(spark, base_dir).properties, "venda")


def neighborhood_stats_rent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rental price-per-m² statistics of every neighborhood of every town."""
    return M.neighborhood_stats(Tables(spark, base_dir).properties, "locacao")


def top_neighborhoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """The free-tier list: the three sale neighborhoods with most listings per town."""
    return M.top_neighborhoods(Tables(spark, base_dir).properties, DEFAULT_PARAMS.free_neighborhoods)


def recent_comparables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The premium comparables: ten newest sale listings of every neighborhood."""
    return M.recent_comparables(Tables(spark, base_dir).properties, DEFAULT_PARAMS.comparables["premium"])


def explore_neighborhoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Free-tier sale report of every town."""
    return M.explore_neighborhoods(Tables(spark, base_dir).properties, "venda", tier="free")


def explore_neighborhoods_premium(spark: SparkSession, base_dir: str) -> DataFrame:
    """Premium sale report of every town."""
    return M.explore_neighborhoods(Tables(spark, base_dir).properties, "venda", tier="premium")


def explore_neighborhoods_rent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Free-tier rental report of every town."""
    return M.explore_neighborhoods(Tables(spark, base_dir).properties, "locacao", tier="free")


def explorer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header figures of the free sale report of every town."""
    return M.explorer_summary(Tables(spark, base_dir).properties)


def explore_all_markets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics for every town, purpose, property type and all types together."""
    return M.explore_all_markets(Tables(spark, base_dir).properties)


def valuation_form_neighborhoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighborhood choices of the valuation form for free users."""
    return M.valuation_form_neighborhoods(Tables(spark, base_dir).properties)


def neighborhood_map_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map markers of the premium sale report."""
    return M.neighborhood_map_layer(M.neighborhood_stats(Tables(spark, base_dir).properties, "venda"))


def municipality_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every municipality with its property and neighborhood counts."""
    t = Tables(spark, base_dir)
    return M.municipality_overview(t.municipalities, t.properties)


def listing_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Health figure: number of served properties."""
    return M.listing_count(Tables(spark, base_dir).properties)


def market_slice(spark: SparkSession, base_dir: str, municipality_id: int = 1,
                 property_type: str = "casa", purpose: str = "venda",
                 neighborhood: str | None = None) -> DataFrame:
    """Served rows of one market with a sane or unknown price per m²."""
    rows = filter_market(Tables(spark, base_dir).properties, municipality_id, property_type, neighborhood)
    return filter_sane_price(filter_purpose(rows, purpose), keep_null=True)


def sane_price_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Served properties whose stored price per m² lies in the sane band."""
    return filter_sane_price(Tables(spark, base_dir).properties)
