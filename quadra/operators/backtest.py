"""Backtest of the valuation rule on properties whose price is known.

Each property is valued from all others: from every sample, the property itself and all
rows of its URL are left out. No property is paired with its sample. With a few known
positions removed, the quartiles of the rest are values at slightly shifted positions
of the whole sample, so only those values are looked up, once for all properties that
need them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadra.config import DEFAULT_PARAMS, Params
from quadra.functions.rounding import round_half_up
from quadra.operators.filters import filter_sane_price
from quadra.operators.quantiles import exact_quantiles, interpolate, value_histogram

QUARTILES = (0.25, 0.5, 0.75)
# Errors are ranked within steps of this many percent, which keeps every window small.
ERROR_STEP = 0.01
_TOWN = "\u0001town"


def _shifted(position: Column, removed: Column) -> Column:
    """Where ``position`` among the remaining sorted values lies among all of them.

    ``removed`` lists runs ``(below, c)``: ``c`` values left out, with ``below`` values before them.
    """
    return F.aggregate(removed, position, lambda at, run: F.when(run["below"] <= at, at + run["c"]).otherwise(at))


def quartiles_without(samples: DataFrame, group: list[str], value: str, left_out: str) -> DataFrame:
    """Per ``group`` and ``left_out``: the rows of the group without those, ``n``, and their ``quartiles``.

    ``left_out`` names what a row is left out with. A name that starts with ``v`` stands
    for a single row, whatever the number of equal rows.
    """
    histogram = value_histogram(samples, group, value)
    single = F.col(left_out).startswith("v")
    counts = samples.groupBy(*group, left_out, value).agg(F.when(F.first(single), F.lit(1).cast("long")).otherwise(F.count(F.lit(1))).alias("gone"))
    removed = (
        counts.join(histogram.select(*group, value, "below", "n"), [*group, value])
        .groupBy(*group, left_out)
        .agg((F.first("n") - F.sum("gone")).alias("n"), F.array_sort(F.collect_list(F.struct("below", F.col("gone").alias("c")))).alias("removed"))
    )
    ends = [f(q * (F.col("n") - 1)) for q in QUARTILES for f in (F.floor, F.ceil)]
    positions = F.when(F.col("n") > 0, F.array(*[_shifted(p.cast("long"), F.col("removed")) for p in ends]))
    asked = removed.withColumn("positions", positions).drop("removed")

    # Positions asked for are few: they depend on the group's size, and on how many rows are left out below them.
    distinct = asked.select(*group, F.explode("positions").alias("at")).distinct()
    marks = histogram.select(*group, F.col("below").alias("at"), F.col(value).alias("v")).unionByName(
        distinct.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    upto = Window.partitionBy(*group).orderBy("at", F.col("asked").asc_nulls_first())
    found = marks.withColumn("v", F.last("v", ignorenulls=True).over(upto)).filter("asked")
    values = found.groupBy(*group).agg(F.map_from_entries(F.collect_list(F.struct("at", "v"))).alias("value_at"))
    ranked = asked.join(values, group, "left").withColumn("ends", F.transform("positions", lambda p: F.col("value_at")[p]))
    quartiles = [round_half_up(interpolate(F.get("ends", F.lit(2 * i)), F.get("ends", F.lit(2 * i + 1)), q * (F.col("n") - 1)), 2) for i, q in enumerate(QUARTILES)]
    return ranked.select(*group, left_out, "n", F.array(*quartiles).alias("quartiles"))


def backtest(properties: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """How well the valuation rule prices properties of known price, per town, type and purpose.

    ``subjects`` rows were priced; ``valued`` of them had a sample, ``fallbacks`` took the
    whole town's since too few rows were left in their neighborhood, ``within_band`` cost
    what the rule's band says, and ``median_error_pct`` is the median distance of the
    estimate from the price in percent of the price.
    """
    town = ["municipality_id", "property_type"]
    price = F.col("price_per_m2")
    url = F.when(F.col("source_url") != "", F.concat(F.lit("u"), "source_url"))
    rows = filter_sane_price(properties, params=params).filter(F.col("property_type").isNotNull()).select(
        *town, "purpose", F.nullif("neighborhood", F.lit("")).alias("hood"), price, F.coalesce(url, F.concat(F.lit("v"), price.cast("string"))).alias("left_out"))

    grains = F.filter(F.array(F.lit(_TOWN), F.col("hood")), lambda g: g.isNotNull())
    samples = rows.select(*town, "left_out", "price_per_m2", F.explode(grains).alias("grain"))
    known = quartiles_without(samples, [*town, "grain"], "price_per_m2", "left_out")

    of_town = known.filter(F.col("grain") == _TOWN).select(*town, "left_out", F.struct("n", "quartiles").alias("town"))
    of_hood = known.filter(F.col("grain") != _TOWN).select(*town, "left_out", F.col("grain").alias("hood"), F.struct("n", "quartiles").alias("near"))
    # Rows without a neighborhood find nothing in this join; their other keys spread them.
    subjects = rows.join(of_town, [*town, "left_out"]).join(of_hood, [*town, "left_out", "hood"], "left")
    enough = F.coalesce(F.col("near.n") >= params.min_sample, F.lit(False))
    used = F.when(enough, F.col("near")).otherwise(F.col("town"))
    priced = subjects.select(*town, "purpose", price, used.alias("used"), (F.col("hood").isNotNull() & ~enough).alias("fell_back")).withColumn("valued", F.col("used.n") > 0)
    low, middle, high = (F.col("used.quartiles")[i] for i in range(3))
    error = F.when(F.col("valued"), 100 * F.abs(middle - price) / price)

    market = [*town, "purpose"]
    counts = priced.groupBy(*market).agg(
        F.count(F.lit(1)).alias("subjects"), F.count_if("valued").alias("valued"), F.count_if(F.col("valued") & F.col("fell_back")).alias("fallbacks"),
        F.count_if(F.col("valued") & price.between(low, high)).alias("within_band"))
    errors = exact_quantiles(priced, market, {"error": error}, [0.5], ERROR_STEP).select(*[F.col(c).alias(f"_{c}") for c in market], F.col("error_0").alias("median_error_pct"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in market]
    return counts.join(errors, same, "left").select(*market, "subjects", "valued", "fallbacks", "within_band", "median_error_pct")
