"""Valuation of a whole table of requests from comparable served listings.

Quartiles of sane price per m² are computed once at both grains, town and
type, and town, type and neighborhood, and every request is joined to them:
no per-request query. A request uses its neighborhood when that sample has at
least ``min_sample`` rows, else its town and type.

Nearest comparables are found without pairing each request with its whole
pool. Only the ``k`` smallest ids of each area value can be chosen, and the
best ``k`` by area gap lie within the ``k`` nearest distinct areas on either
side of the request's area; requests are joined to those candidate areas by
their position in the sorted distinct areas, an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadra.config import BASIS_FALLBACK, BASIS_NEIGHBORHOOD, DEFAULT_PARAMS, Params
from quadra.functions.rounding import money_times_area, round_half_up
from quadra.operators.filters import filter_sane_price
from quadra.operators.joins import left_join_on_present_keys
from quadra.operators.quantiles import exact_quantiles

VALID, INVALID, NO_COMPARABLES, OK = "valid", "invalid_request", "no_comparables", "ok"



def validate_requests(requests: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Mark each request valid or invalid; a missing tier means free."""
    tier = F.coalesce(F.col("tier"), F.lit("free"))
    area = F.col("area_m2")
    invalid = (
        area.isNull() | F.isnan(area) | (area <= 0)
        | F.col("municipality_id").isNull() | F.col("property_type").isNull()
        | ~tier.isin(*params.comparables.keys())
    )
    return requests.select(
        "request_id", "municipality_id", "property_type",
        F.nullif(F.col("neighborhood"), F.lit("")).alias("neighborhood"),
        "area_m2", tier.alias("tier"),
        F.when(invalid, F.lit(INVALID)).otherwise(F.lit(VALID)).alias("status"),
    )


def _quartiles(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Count and rounded interpolated quartiles of price per m² per group."""
    q = exact_quantiles(rows, keys, {"pm2": F.col("price_per_m2")}, [0.25, 0.5, 0.75])
    return q.select(
        *keys, F.col("n_pm2").alias("n"),
        round_half_up(F.col("pm2_0"), 2).alias("p25_pm2"),
        round_half_up(F.col("pm2_1"), 2).alias("median_pm2"),
        round_half_up(F.col("pm2_2"), 2).alias("p75_pm2"),
    )


_TOWN_GRAIN = "\u0001town"


def _both_grains(properties: DataFrame, params: Params) -> DataFrame:
    """Quartiles at both valuation grains from one histogram pass: each sane row
    counts for its town and type (``_grain`` marker) and, when it has one, for
    its neighborhood."""
    rows = filter_sane_price(properties, params=params).filter(F.col("property_type").isNotNull())
    grains = F.when(F.col("neighborhood").isNull(), F.array(F.lit(_TOWN_GRAIN))).otherwise(
        F.array(F.lit(_TOWN_GRAIN), F.col("neighborhood")))
    tagged = rows.select("municipality_id", "property_type", "price_per_m2", F.explode(grains).alias("_grain"))
    return _quartiles(tagged, ["municipality_id", "property_type", "_grain"])


def price_quartiles(properties: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Quartiles per (town, type) with neighborhood NULL, and per (town, type, neighborhood)."""
    q = _both_grains(properties, params)
    hood = F.when(F.col("_grain") != _TOWN_GRAIN, F.col("_grain"))
    return q.select("municipality_id", "property_type", hood.alias("neighborhood"), "n", "p25_pm2", "median_pm2",
                    "p75_pm2")


def estimate_prices(requests: DataFrame, properties: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Estimate, band and sample of every request (``requests`` already validated)."""
    both = _both_grains(properties, params)
    figures = ("n", "p25_pm2", "median_pm2", "p75_pm2")
    town = both.filter(F.col("_grain") == _TOWN_GRAIN).select(
        "municipality_id", "property_type", *[F.col(c).alias(f"t_{c}") for c in figures],
    )
    hood = both.filter(F.col("_grain") != _TOWN_GRAIN).select(
        "municipality_id", "property_type", F.col("_grain").alias("_req_hood"),
        *[F.col(c).alias(f"h_{c}") for c in figures],
    )
    valid = requests.filter(F.col("status") == VALID).withColumn("_req_hood", F.col("neighborhood"))
    # Requests without a neighborhood skip the neighborhood lookup without
    # gathering in one shuffle partition.
    j = left_join_on_present_keys(
        valid.join(town, ["municipality_id", "property_type"], "left"), hood,
        ["municipality_id", "_req_hood", "property_type"], spread="request_id",
    )
    has_hood = F.col("neighborhood").isNotNull()
    hood_n = F.coalesce(F.col("h_n"), F.lit(0))
    use_hood = has_hood & (hood_n >= F.lit(params.min_sample))
    fell_back = has_hood & ~use_hood

    def pick(name: str) -> Column:
        return F.when(use_hood, F.col(f"h_{name}")).when(fell_back | ~has_hood, F.col(f"t_{name}"))

    n = F.coalesce(pick("n"), F.lit(0)).cast("long")
    median, p25, p75 = pick("median_pm2"), pick("p25_pm2"), pick("p75_pm2")
    return with_invalid(j.select(*priced(use_hood, fell_back, n, p25, median, p75, params)), requests)


def priced(use_hood: Column, fell_back: Column, n: Column, p25: Column, median: Column, p75: Column,
           params: Params = DEFAULT_PARAMS) -> list[Column]:
    """The columns of a valid request's estimate from the size and quartiles of its sample."""
    found = (n > 0) & median.isNotNull()
    area = F.col("area_m2")
    return [
        F.col("request_id"),
        F.when(found, F.lit(OK)).otherwise(F.lit(NO_COMPARABLES)).alias("status"),
        F.when(fell_back, F.lit(BASIS_FALLBACK)).otherwise(F.lit(BASIS_NEIGHBORHOOD)).alias("basis"),
        F.when(use_hood, F.lit("neighborhood")).otherwise(F.lit("municipality_type")).alias("basis_level"),
        n.alias("sample_size"),
        F.when(found, n >= F.lit(params.min_sample)).alias("reliable"),
        F.when(found, median).alias("price_per_m2_median"),
        F.when(found, p25).alias("p25_pm2"),
        F.when(found, p75).alias("p75_pm2"),
        F.when(found, money_times_area(median, area)).alias("estimated_price"),
        F.when(found, money_times_area(p25, area)).alias("low"),
        F.when(found, money_times_area(p75, area)).alias("high"),
    ]


def with_invalid(estimates: DataFrame, requests: DataFrame) -> DataFrame:
    """``estimates`` of the valid requests, and the others with their status only."""
    invalid = requests.filter(F.col("status") != VALID).select("request_id", F.lit(INVALID).alias("status"))
    return estimates.unionByName(invalid, allowMissingColumns=True)


def _nearest_by_area(pool: DataFrame, reqs: DataFrame, group: list[str], trim: int) -> DataFrame:
    """Candidate pool rows for each request: all rows of the ``_side`` nearest
    distinct areas at or below the request's area ``x`` and of the ``_side``
    nearest above it, keeping only the ``trim`` smallest ids of each area
    (``_side <= trim``).

    ``pool``: group columns, ``a`` (area), ``id`` and payload columns.
    ``reqs``: group columns, ``x`` and ``_side``. Returns reqs columns + pool columns.
    """
    per_area = Window.partitionBy(*group, "a").orderBy("id")
    trimmed = pool.withColumn("_i", F.row_number().over(per_area)).filter(F.col("_i") <= F.lit(trim)).drop("_i")
    areas = trimmed.select(*group, "a").distinct()
    by_area = Window.partitionBy(*group).orderBy("a")
    ranked_areas = areas.withColumn("_pos", F.row_number().over(by_area))
    # Position of each request among the distinct areas: how many are <= x.
    marks = (
        ranked_areas.select(*group, F.col("a").alias("_v"), F.lit(0).alias("_is_req"), F.col("_pos"),
                            F.lit(None).cast("int").alias("_side"))
        .unionByName(reqs.select(*group, F.col("x").alias("_v"), F.lit(1).alias("_is_req"),
                                 F.lit(None).cast("int").alias("_pos"), F.col("_side").cast("int")))
    )
    upto = Window.partitionBy(*group).orderBy(F.col("_v"), F.col("_is_req")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    below = (
        marks.withColumn("_c", F.max("_pos").over(upto))
        .filter(F.col("_is_req") == 1)
        .select(*group, F.col("_v").alias("x"), "_side", F.coalesce(F.col("_c"), F.lit(0)).alias("_c"))
    )
    wanted = below.select(
        *group, "x", "_side",
        F.explode(F.sequence(F.col("_c") - F.col("_side") + 1, F.col("_c") + F.col("_side"))).alias("_pos"),
    ).filter(F.col("_pos") >= 1)
    chosen = wanted.join(ranked_areas, group + ["_pos"]).drop("_pos")
    return chosen.join(trimmed, group + ["a"])


def nearest_comparables(requests: DataFrame, properties: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """For every valid request, the ``k`` sane listings of its town and type most
    like it (``k`` by tier): rows with NULL neighborhood first, then rows of the
    request's neighborhood (an absent one compares as empty text), then the rest;
    within each, smallest area gap with NULL area as 0; then smallest id."""
    kmax = params.max_comparables
    sane = filter_sane_price(properties, params=params).filter(F.col("property_type").isNotNull())
    # The search carries only the columns it ranks on; the rest is attached to the winners.
    pool = sane.select("municipality_id", F.col("property_type").alias("ptype"), "id",
                       F.coalesce(F.col("area_m2"), F.lit(0.0)).alias("a"), "neighborhood")
    k_of_tier = F.create_map(*[x for t, k in params.comparables.items() for x in (F.lit(t), F.lit(k))])
    valid = requests.filter(F.col("status") == VALID).select(
        "request_id", "municipality_id", F.col("property_type").alias("ptype"),
        F.coalesce(F.col("neighborhood"), F.lit("")).alias("key"),
        F.col("area_m2").alias("x"), k_of_tier[F.col("tier")].alias("k"),
    )
    town = ["municipality_id", "ptype"]
    # Distinct request shapes: repeated requests share one search.
    shapes = valid.select(*town, "key", "x", "k").distinct()
    # One search over three kinds of group per town and type: rows without a
    # neighborhood, rows of one neighborhood, and all rows with a neighborhood.
    # A pool row serves its own neighborhood's group and the group of all named
    # rows; a request looks in its neighborhood's group and the two others.
    no_hood, any_hood = "\u0001none", "\u0001any"
    pool_groups = pool.select(
        *town, "id", "a", "neighborhood",
        F.explode(F.when(F.col("neighborhood").isNull(), F.array(F.lit(no_hood)))
                  .otherwise(F.array(F.col("neighborhood"), F.lit(any_hood)))).alias("g"),
    )
    # k nearest areas per side in the request's own and the no-neighborhood
    # groups; 2k in the "any" group, which is only needed when the request's
    # own neighborhood holds fewer than k rows, so at least k of its 2k nearest
    # on each side belong to other neighborhoods.
    shape_groups = shapes.select(
        *town, "key", "x", "k", F.explode(F.array(F.col("key"), F.lit(no_hood), F.lit(any_hood))).alias("g"),
    ).withColumn("_side", F.when(F.col("g") == any_hood, 2 * F.col("k")).otherwise(F.col("k")))
    found = _nearest_by_area(pool_groups, shape_groups.select(*town, "g", "x", "_side").distinct(),
                             town + ["g"], 2 * kmax)
    matched = shape_groups.join(found, town + ["g", "x", "_side"])
    candidates = matched.filter(
        (F.col("g") == no_hood) | (F.col("g") == F.col("key"))
        | ((F.col("g") == any_hood) & (F.col("neighborhood") != F.col("key")))
    ).select(
        *town, "key", "x", "k", "id", "a",
        F.when(F.col("neighborhood").isNull(), F.lit(0)).when(F.col("neighborhood") == F.col("key"), F.lit(1))
        .otherwise(F.lit(2)).alias("_class"),
    )
    order = Window.partitionBy(*town, "key", "x", "k").orderBy(
        "_class", F.abs(F.col("a") - F.col("x")), "id"
    )
    best = candidates.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= F.lit(kmax))
    chosen = valid.join(best, town + ["key", "x", "k"]).filter(F.col("rank") <= F.col("k"))
    payload = sane.select("id", "neighborhood", "external_id", "property_type", "price_brl", "area_m2",
                          "price_per_m2", "source_url", "title", "collected_at")
    out = chosen.select("request_id", "rank", "id").join(payload, "id")
    return out.select(
        "request_id", F.col("rank").cast("int").alias("rank"), "id", "neighborhood", "external_id",
        "property_type", "price_brl", "area_m2", "price_per_m2", "source_url", "title", "collected_at",
    )


def valuate(requests: DataFrame, properties: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Per request: status, basis, sample, estimate and band, plus nested comparables."""
    validated = validate_requests(requests, params)
    estimates = estimate_prices(validated, properties, params)
    comps = nearest_comparables(validated, properties, params)
    fields = ["rank", "id", "neighborhood", "external_id", "property_type", "price_brl", "area_m2",
              "price_per_m2", "source_url", "title", "collected_at"]
    nested = comps.groupBy("request_id").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("comparables"))
    j = estimates.join(nested, "request_id", "left")
    ok = F.col("status") == OK
    empty = F.array().cast(nested.schema["comparables"].dataType)
    return j.withColumn("comparables", F.when(ok, F.coalesce(F.col("comparables"), empty))).withColumn(
        "comparables_returned", F.when(ok, F.size("comparables")).cast("int")
    )
