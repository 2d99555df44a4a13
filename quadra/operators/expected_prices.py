"""What a property usually costs per m², learned from all served listings.

The model is a table of mean logarithmic prices: over everything, per property type, and
within it per market, town and neighborhood. Each mean is drawn towards the one above
it, the more so the fewer rows it has, so that rare and unseen places get a sound price
too. Sums are kept apart for five folds of the listings: a listing is judged by the other
folds only, never by its own price. They are whole numbers, so they don't depend on the
order in which rows are added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadra.config import DEFAULT_PARAMS, Params
from quadra.operators.filters import filter_sane_price, market_of

FOLDS = 5
PLACES = ["property_type", "market", "municipality_id", "neighborhood"]
# A mean over this many rows counts as much as the one above it.
WEIGHT = 8
_UNIT = 1e9  # logarithms are summed in billionths


def _placed(df: DataFrame) -> DataFrame:
    """``df`` with ``fold`` and the model's places; absent ones are empty texts."""
    owner = F.when(F.col("source_url") != "", F.xxhash64("source_url")).otherwise(F.xxhash64("id"))
    texts = {"property_type": F.col("property_type"), "market": market_of(F.col("purpose")), "neighborhood": F.col("neighborhood")}
    places = [F.coalesce(texts[p], F.lit("")).alias(f"_{p}") if p in texts else F.col(p).alias(f"_{p}") for p in PLACES]
    return df.select("*", F.pmod(owner, F.lit(FOLDS)).cast("int").alias("fold"), *places)


def learn_prices(properties: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """The model: for every place and level above it, rows and summed logarithms of each fold.

    ``level`` is the number of places that a row of the model names.
    """
    rows = _placed(filter_sane_price(properties, params=params)).withColumn("_log", F.round(F.log("price_per_m2") * _UNIT).cast("long"))
    own = [F.when(F.col("fold") == f, F.col("_log")) for f in range(FOLDS)]
    level = sum((1 - F.grouping(f"_{p}") for p in PLACES), F.lit(0)).alias("level")
    return rows.rollup(*[f"_{p}" for p in PLACES]).agg(
        level, F.array(*[F.count(c) for c in own]).alias("n"), F.array(*[F.coalesce(F.sum(c), F.lit(0)) for c in own]).alias("total"))


def expected_price(listings: DataFrame, model: DataFrame, known: bool = False) -> DataFrame:
    """``listings`` with ``fold`` and ``expected_pm2``, NULL if nothing was learned.

    Listings that the model was learned from are ``known``: their own fold is left out.
    """
    out = _placed(listings)
    top = model.filter("level = 0").select("n", "total").first()
    sums = [(F.array(*map(F.lit, top["n"])), F.array(*map(F.lit, top["total"])))] if top else []
    for level in range(1, len(PLACES) + 1) if top else ():
        names = [f"_{p}" for p in PLACES[:level]]
        out = out.join(model.filter(F.col("level") == level).select(*names, F.col("n").alias(f"_n{level}"), F.col("total").alias(f"_total{level}")), names, "left")
        sums.append((F.col(f"_n{level}"), F.col(f"_total{level}")))

    def learned(per_fold: Column) -> Column:
        folds = [F.coalesce(per_fold[f], F.lit(0)) for f in range(FOLDS)]
        return sum((F.when(F.col("fold") == f, 0).otherwise(c) if known else c for f, c in enumerate(folds)), F.lit(0))

    mean = F.lit(None).cast("double")
    for level, (n, total) in enumerate(sums):
        n, total = learned(n), learned(total) / _UNIT
        mean = F.when(n > 0, total / n) if level == 0 else (total + WEIGHT * mean) / (n + WEIGHT)
    return out.select(*listings.columns, "fold", F.exp(mean).alias("expected_pm2"))


def price_gaps(properties: DataFrame, model: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Every property of sane price with what it would be expected to cost, and the difference in percent."""
    priced = expected_price(filter_sane_price(properties, params=params), model, known=True)
    gap = 100 * (F.col("price_per_m2") - F.col("expected_pm2")) / F.col("expected_pm2")
    return priced.select("id", "fold", "price_per_m2", "expected_pm2", gap.alias("gap_pct"))
