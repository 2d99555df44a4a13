"""Decimal rounding of computed doubles.

Sums, means and interpolated percentiles carry binary noise that depends on
evaluation order (2495.215 may come out as 2495.2149999999997). Values are
first brought to ``decimal(28,10)``, which absorbs that noise, and then
rounded half away from zero, so a report gives the same figure however its
aggregation was split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column, places: int) -> Column:
    """Round half away from zero to ``places`` decimals, returned as a double.

    Values too large for ``decimal(28,10)`` are rounded as doubles.
    """
    exact = F.round(c.try_cast("decimal(28,10)"), places).cast("double")
    return F.when(c.isNull() | F.isnan(c), c).otherwise(F.coalesce(exact, F.round(c, places)))


def money_times_area(price_per_m2: Column, area: Column, places: int = 2) -> Column:
    """``price_per_m2 * area`` rounded half away from zero, in exact decimal arithmetic.

    The price is a two-decimal figure and the area is taken to six decimals, so
    the product is exact and a half-cent tie rounds the same way everywhere.
    Products too large for decimals are rounded as doubles.
    """
    exact = F.round(price_per_m2.try_cast("decimal(12,2)") * area.try_cast("decimal(24,6)"), places).cast("double")
    return F.when(price_per_m2.isNull() | area.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(exact, F.round(price_per_m2 * area, places))
    )
