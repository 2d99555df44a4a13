"""Valuations as they would have been at an earlier time.

A request only sees listings collected before it, so every request has a sample of its
own. No request is joined with its sample. What lies before a time is counted in two
parts, the days before and the hours of the same day, which keeps windows small even
where one town holds much of the table. A quartile is then found digit by digit: the
sorted prices of a market form a tree with sixteen branches at each node, and running
counts of the branches tell at every level which one holds the wanted position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadra.config import DEFAULT_PARAMS, Params
from quadra.functions.rounding import round_half_up
from quadra.operators.filters import filter_sane_price
from quadra.operators.geocode import add_neighborhood_key
from quadra.operators.quantiles import interpolate
from quadra.operators.valuation import VALID, priced, with_invalid
from quadra.sources.files import shared_dir

QUARTILES = (0.25, 0.5, 0.75)
BRANCHES_BITS = 4
_MARKET = ["municipality_id", "property_type", "grain"]
_TOWN = "\u0001town"


def totals_before(rows: DataFrame, moments: DataFrame, keys: list[str], totals: dict[str, tuple], branches: int = 0) -> DataFrame:
    """``moments(keys, at)`` with totals over the ``rows`` of the same keys and an earlier ``at``.

    ``at`` is in microseconds. ``totals`` maps each new column to an aggregate function and
    the column it is taken of; the function must also combine its own results. With
    ``branches``, each total is taken for every value of the column ``branch`` below that
    number, which is added to its name. Rows stay narrow until they are totalled.
    """
    by = ["branch"] if branches else []
    wanted = {f"{name}{i}": (f, F.when(F.col("branch") == i, F.col(c))) for name, (f, c) in totals.items() for i in range(branches)} or {name: (f, F.col(c)) for name, (f, c) in totals.items()}
    day = F.floor(F.col("at") / 86_400_000_000)
    rows, moments = rows.withColumn("_day", day), moments.select(*keys, "at").distinct().withColumn("_day", day)
    daily = rows.groupBy(*keys, "_day", *by).agg(*[f(c).alias(c) for f, c in totals.values()])
    marked = daily.unionByName(moments.select(*keys, "_day").distinct().withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    days = Window.partitionBy(*keys).orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    past = marked.select(*keys, "_day", "_asked", *[f(c).over(days).alias(f"_{name}") for name, (f, c) in wanted.items()]).filter("_asked").drop("_asked")

    hours = Window.partitionBy(*keys, "_day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    # Only days that someone asks about are looked at by the hour.
    same_day = rows.join(moments.select(*keys, "_day").distinct(), [*keys, "_day"], "left_semi").select(*keys, "_day", "at", *by, *[c for _, c in totals.values()])
    both = same_day.unionByName(moments.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    today = both.select(*keys, "_day", "at", "_asked", *[f(c).over(hours).alias(name) for name, (f, c) in wanted.items()]).filter("_asked")

    def joined(name: str, f) -> Column:
        return F.greatest(name, f"_{name}") if f is F.max else F.coalesce(F.col(name), F.lit(0)) + F.coalesce(F.col(f"_{name}"), F.lit(0))

    return today.join(past, [*keys, "_day"]).select(*keys, "at", *[joined(name, f).alias(name) for name, (f, _) in wanted.items()])


def _values_at(samples: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked(market, at, position)`` with the value at that sorted position among earlier samples."""
    values = samples.select(*_MARKET, "price_per_m2").distinct()
    values = values.withColumn("code", F.row_number().over(Window.partitionBy(*_MARKET).orderBy("price_per_m2")) - 1).checkpoint()
    coded = samples.join(values, [*_MARKET, "price_per_m2"]).select(*_MARKET, "at", "code").checkpoint()
    highest = values.agg(F.coalesce(F.max("code"), F.lit(0)).alias("m")).first()["m"]
    levels = max(1, -(-int(highest).bit_length() // BRANCHES_BITS))
    found = asked.withColumn("node", F.lit(0)).withColumn("left", F.col("position"))
    branches = range(1 << BRANCHES_BITS)
    for level in reversed(range(levels)):
        branch = F.shiftright("code", level * BRANCHES_BITS) % len(branches)
        rows = coded.select(*_MARKET, "at", F.shiftright("code", (level + 1) * BRANCHES_BITS).alias("node"), branch.alias("branch"), F.lit(1).alias("one"))
        counted = found.join(totals_before(rows, found, [*_MARKET, "node"], {"n": (F.sum, "one")}, len(branches)), [*_MARKET, "node", "at"])
        upto = [sum((F.col(f"n{j}") for j in range(i + 1)), F.lit(0)) for i in branches]
        passed = [F.when(upto[i] <= F.col("left"), 1).otherwise(0) for i in branches]
        found = counted.select(
            *asked.columns, (F.col("node") * len(branches) + sum(passed[:-1], F.lit(0))).cast("int").alias("node"),
            (F.col("left") - sum((p * F.col(f"n{i}") for i, p in enumerate(passed[:-1])), F.lit(0))).alias("left")).checkpoint()
    return found.join(values.withColumnRenamed("code", "node"), [*_MARKET, "node"]).select(*asked.columns, F.col("price_per_m2").alias("value"))


def valuate_as_of(requests: DataFrame, listings: DataFrame, municipalities: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """The estimate of every request from the listings collected before it.

    ``requests`` are validated and keep ``requested_at``. Every snapshot of a listing
    counts. ``newest_sample_at`` is the latest collection in the sample that was used.
    """
    shared_dir(listings.sparkSession)
    sane = filter_sane_price(listings, params=params).filter(F.col("property_type").isNotNull() & F.col("collected_at").isNotNull())
    keyed = add_neighborhood_key(sane, municipalities)
    grains = F.filter(F.array(F.lit(_TOWN), F.col("neighborhood")), lambda g: g.isNotNull())
    micros = F.unix_micros(F.col("collected_at").cast("timestamp"))
    samples = keyed.select("municipality_id", "property_type", F.explode(grains).alias("grain"), micros.alias("at"), micros.alias("collected"), "price_per_m2", F.lit(1).alias("one")).checkpoint()

    valid = requests.filter(F.col("status") == VALID).withColumn("at", F.unix_micros(F.col("requested_at").cast("timestamp"))).checkpoint()
    moments = valid.select("municipality_id", "property_type", F.explode(grains).alias("grain"), "at")
    sizes = totals_before(samples, moments, _MARKET, {"n": (F.sum, "one"), "newest": (F.max, "collected")})
    town = sizes.filter(F.col("grain") == _TOWN).select("municipality_id", "property_type", "at", F.struct("n", "newest").alias("town"))
    near = sizes.filter(F.col("grain") != _TOWN).select("municipality_id", "property_type", "at", F.col("grain").alias("neighborhood"), F.struct("n", "newest").alias("near"))
    sized = valid.join(town, ["municipality_id", "property_type", "at"]).join(near, ["municipality_id", "property_type", "at", "neighborhood"], "left")
    enough = F.coalesce(F.col("near.n") >= params.min_sample, F.lit(False))
    used = F.when(enough, F.col("near")).otherwise(F.col("town"))
    sized = sized.withColumn("use_hood", enough).withColumn("grain", F.when(enough, F.col("neighborhood")).otherwise(_TOWN)).withColumn("used", used).checkpoint()

    n = F.col("used.n")
    ends = [f(q * (n - 1)).cast("long") for q in QUARTILES for f in (F.floor, F.ceil)]
    asked = sized.filter(n > 0).select(*_MARKET, "at", F.explode(F.array(*ends)).alias("position")).distinct()
    values = _values_at(samples, asked).groupBy(*_MARKET, "at").agg(F.map_from_entries(F.collect_list(F.struct("position", "value"))).alias("value_at"))
    ranked = sized.join(values, [*_MARKET, "at"], "left")
    p25, median, p75 = (round_half_up(interpolate(F.col("value_at")[ends[2 * i]], F.col("value_at")[ends[2 * i + 1]], q * (n - 1)), 2) for i, q in enumerate(QUARTILES))
    fell_back = F.col("neighborhood").isNotNull() & ~F.col("use_hood")
    newest = F.when(n > 0, F.timestamp_micros(F.col("used.newest")).cast("timestamp_ntz")).alias("newest_sample_at")
    return with_invalid(ranked.select(*priced(F.col("use_hood"), fell_back, n, p25, median, p75, params), newest), requests)
