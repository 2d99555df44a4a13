"""Data-quality reports over served properties: outliers and coverage.

The stored data is never changed; the reports only count. Each report is one
aggregation over one scan.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadra.config import DEFAULT_PARAMS, Params
from quadra.operators.filters import is_sane_price

log = logging.getLogger(__name__)


def _too_low(params: Params) -> Column:
    return F.col("price_per_m2") < F.lit(params.pm2_min)


def _too_high(params: Params) -> Column:
    return F.col("price_per_m2") > F.lit(params.pm2_max)


def _pct(count: Column, total: Column) -> Column:
    """floor(100 * count / total) as an int, 0 when total is 0."""
    return F.when(total == 0, F.lit(0)).otherwise(F.floor(F.lit(100) * count / total)).cast("int")


def coverage_aggregates(params: Params = DEFAULT_PARAMS, with_outliers: bool = True) -> list[Column]:
    total = F.count(F.lit(1))
    coords = F.count_if(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    hood = F.count_if(F.col("neighborhood").isNotNull())
    sane = F.count_if(F.coalesce(is_sane_price(F.col("price_per_m2"), params), F.lit(False)))
    dist = F.count_if(F.col("distance_to_landmark_m").isNotNull())
    out = [total.alias("total")]
    if with_outliers:
        out.append(F.count_if(_too_low(params) | _too_high(params)).alias("outliers"))
    out += [
        coords.alias("with_coordinates"), _pct(coords, total).alias("pct_coordinates"),
        hood.alias("with_neighborhood"), _pct(hood, total).alias("pct_neighborhood"),
        sane.alias("sane_price"), _pct(sane, total).alias("pct_sane_price"),
        dist.alias("with_distance"), _pct(dist, total).alias("pct_distance"),
        F.count_distinct("neighborhood").alias("distinct_neighborhoods"),
    ]
    return out


def data_quality_check(properties: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Outlier count and coverage of all served properties, in one row."""
    return properties.agg(*coverage_aggregates(params))


def warn_outliers(report: DataFrame) -> int:
    """Log a warning when the report counts outliers; returns the count."""
    n = int(report.select("outliers").first()[0])
    if n > 0:
        log.warning("%d properties have a price per m² outside the sane band; data is left unchanged", n)
    return n


def coverage_by_town(properties: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return properties.groupBy("municipality_id").agg(*coverage_aggregates(params, with_outliers=False))


def outlier_listings(properties: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Properties with a price per m² outside the band, marked too_low or too_high."""
    kind = F.when(_too_low(params), F.lit("too_low")).when(_too_high(params), F.lit("too_high"))
    return properties.filter(_too_low(params) | _too_high(params)).select(
        "id", "municipality_id", "neighborhood", "property_type", "purpose", "price_brl", "area_m2",
        "price_per_m2", "source_url", kind.alias("kind"),
    )


def outliers_by_town(properties: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return properties.groupBy("municipality_id", "property_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_too_low(params)).alias("too_low"),
        F.count_if(_too_high(params)).alias("too_high"),
        F.count_if(F.col("price_per_m2").isNull()).alias("nulls"),
    )


def approx_distinct_neighborhoods(properties: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct neighborhoods and URLs per town."""
    return properties.groupBy("municipality_id").agg(
        F.approx_count_distinct("neighborhood", rsd).alias("neighborhoods"),
        F.approx_count_distinct("source_url", rsd).alias("urls"),
    )


def approx_neighborhood_price_quantiles(properties: DataFrame, accuracy: int = 10000,
                                        params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Approximate sale price-per-m² quartiles per neighborhood with bounded memory
    per group (a mergeable quantile sketch; rank error about n / accuracy)."""
    from quadra.operators.filters import filter_purpose, filter_sane_price

    rows = filter_sane_price(filter_purpose(properties, "venda"), params=params).filter(
        F.col("neighborhood").isNotNull()
    )
    q = F.percentile_approx("price_per_m2", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("municipality_id", "neighborhood").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "municipality_id", "neighborhood", "n",
        F.col("_q")[0].alias("p25_pm2"), F.col("_q")[1].alias("median_pm2"), F.col("_q")[2].alias("p75_pm2"),
    )
