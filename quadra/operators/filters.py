"""Row filters shared by the reports: purpose, market, sane price band, requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadra.config import DEFAULT_PARAMS, PURPOSE_VALUES, Params


def purpose_values(purpose: str) -> tuple[str, ...]:
    if purpose not in PURPOSE_VALUES:
        raise ValueError(f"unknown purpose {purpose!r}; expected one of {sorted(PURPOSE_VALUES)}")
    return PURPOSE_VALUES[purpose]


def filter_purpose(df: DataFrame, purpose: str) -> DataFrame:
    """Sale takes ``venda`` and ``venda-e-locacao``; rent takes only ``locacao``."""
    return df.filter(F.col("purpose").isin(*purpose_values(purpose)))


def market_of(purpose: Column) -> Column:
    """The report market a stored purpose belongs to, or NULL for none."""
    out = F.lit(None).cast("string")
    for market, values in PURPOSE_VALUES.items():
        out = F.when(purpose.isin(*values), F.lit(market)).otherwise(out)
    return out


def filter_market(df: DataFrame, municipality_id=None, property_type=None, neighborhood=None,
                  neighborhood_col: str = "neighborhood") -> DataFrame:
    """Equality filters; a NULL or empty optional argument adds no filter."""
    if municipality_id is not None:
        df = df.filter(F.col("municipality_id") == F.lit(municipality_id))
    if property_type:
        df = df.filter(F.col("property_type") == F.lit(property_type))
    if neighborhood:
        df = df.filter(F.col(neighborhood_col) == F.lit(neighborhood))
    return df


def is_sane_price(pm2: Column, params: Params = DEFAULT_PARAMS) -> Column:
    """Stored price per m² inside the sane band (NULL and NaN are not sane)."""
    return pm2.between(F.lit(params.pm2_min), F.lit(params.pm2_max)) & ~F.isnan(pm2)


def filter_sane_price(df: DataFrame, keep_null: bool = False, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Keep rows in the sane band; with ``keep_null`` also rows with no price per m²."""
    pm2 = F.col("price_per_m2")
    cond = F.coalesce(is_sane_price(pm2, params), F.lit(False))
    if keep_null:
        cond = cond | pm2.isNull()
    return df.filter(cond)
