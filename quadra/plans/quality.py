"""Data-quality report jobs over served properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadra.operators import quality as Q
from quadra.sources.tables import Tables


def data_quality_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outliers and coverage of all served properties; warns when outliers exist."""
    report = Q.data_quality_check(Tables(spark, base_dir).properties)
    Q.warn_outliers(report)
    return report


def coverage_by_town(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.coverage_by_town(Tables(spark, base_dir).properties)


def outlier_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.outlier_listings(Tables(spark, base_dir).properties)


def outliers_by_town(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.outliers_by_town(Tables(spark, base_dir).properties)


def approx_distinct_neighborhoods(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.approx_distinct_neighborhoods(Tables(spark, base_dir).properties)


def approx_neighborhood_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.approx_neighborhood_price_quantiles(Tables(spark, base_dir).properties)
