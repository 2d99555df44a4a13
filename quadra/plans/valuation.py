"""Valuation jobs over a table of requests and the served properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadra.operators import valuation as V
from quadra.operators import expected_prices as E
from quadra.operators.backtest import backtest
from quadra.operators.valuation_history import valuate_as_of
from quadra.sources import files
from quadra.sources.tables import Tables


def validate_valuation_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request with its effective tier and validity."""
    return V.validate_requests(Tables(spark, base_dir).valuation_requests)


def price_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sane price-per-m² quartiles at both valuation grains."""
    return V.price_quartiles(Tables(spark, base_dir).properties)


def estimate_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated price and band of every request."""
    t = Tables(spark, base_dir)
    return V.estimate_prices(V.validate_requests(t.valuation_requests), t.properties)


def nearest_comparables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most similar sane listings of every valid request."""
    t = Tables(spark, base_dir)
    return V.nearest_comparables(V.validate_requests(t.valuation_requests), t.properties)


def valuate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full valuation of every request: estimate, band and nested comparables."""
    t = Tables(spark, base_dir)
    return V.valuate(t.valuation_requests, t.properties)


def backtest_valuations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the valuation rule prices served properties whose price is known."""
    return backtest(Tables(spark, base_dir).properties)


def valuate_requests_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the valuation rule would have answered on the day of each request."""
    t = Tables(spark, base_dir)
    requests = V.validate_requests(t.valuation_requests).join(t.valuation_requests.select("request_id", "requested_at"), "request_id")
    return valuate_as_of(requests, t.listings, t.municipalities)


def learn_expected_prices(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn usual prices per m², publish the model in ``out_dir``, and judge every served listing by it.

    New listings are priced with ``expected_price`` and the current version of the model.
    """
    t = Tables(spark, base_dir)
    path = files.publish_version(E.learn_prices(t.properties), out_dir or files.published_dir(spark, "expected_prices"))
    return E.price_gaps(t.properties, spark.read.parquet(path))
