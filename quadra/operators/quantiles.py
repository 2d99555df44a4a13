"""Exact order statistics that stay distributed under skew.

A neighborhood may hold a large share of all rows. Instead of sorting a
group's rows in one task, values are first counted per ``(group, value)``
with map-side partial aggregation, so the work per group is bounded by its
distinct values rather than its rows. Cumulative counts over that histogram
locate any rank exactly.

The interpolated quantile at ``q`` of ``n`` sorted values uses position
``p = q * (n - 1)`` and interpolates between the values at ``floor(p)`` and
``ceil(p)`` as ``(ceil(p) - p) * lo + (p - floor(p)) * hi``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_histogram(df: DataFrame, keys: list[str], value: str, bucket_width: float | None = None,
                    weight: str | None = None) -> DataFrame:
    """Per ``(keys, value)``: count ``c``, cumulative count ``cum``, rows before
    it ``below`` and group size ``n``. NULL values are skipped. With ``weight``, a
    row of ``df`` stands for that many.

    Without ``bucket_width`` the running count is one window over the group's
    distinct values. With it, values fall into buckets ``floor(value /
    bucket_width)``: one window runs over a group's bucket totals and another
    over the distinct values of each (group, bucket), so no task receives all
    distinct values of a large group.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("c"))
    upto = Window.unboundedPreceding, Window.currentRow
    if bucket_width is None:
        ordered = Window.partitionBy(*keys).orderBy(value).rowsBetween(*upto)
        return (
            counts.withColumn("cum", F.sum("c").over(ordered))
            .withColumn("n", F.sum("c").over(Window.partitionBy(*keys)))
            .withColumn("below", F.col("cum") - F.col("c"))
        )
    bucketed = counts.withColumn("_bucket", F.floor(F.col(value) / F.lit(bucket_width)))
    totals = bucketed.groupBy(*keys, "_bucket").agg(F.sum("c").alias("_bc"))
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(*upto)
    totals = (
        totals.withColumn("_before", F.sum("_bc").over(by_bucket) - F.col("_bc"))
        .withColumn("n", F.sum("_bc").over(Window.partitionBy(*keys)))
        .drop("_bc")
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(*upto)
    ranked = bucketed.withColumn("_wcum", F.sum("c").over(within))
    totals = totals.select(*[F.col(k).alias(f"_t_{k}") for k in keys + ["_bucket"]], "_before", "n")
    # Grouping keys may be NULL, so buckets are matched null-safely.
    on = [ranked[k].eqNullSafe(totals[f"_t_{k}"]) for k in keys + ["_bucket"]]
    return (
        ranked.join(totals, on)
        .withColumn("cum", F.col("_before") + F.col("_wcum"))
        .withColumn("below", F.col("cum") - F.col("c"))
        .drop("_bucket", "_before", "_wcum", *[f"_t_{k}" for k in keys + ["_bucket"]])
    )


def value_at(position: Column, value: str, cum: str = "cum") -> Column:
    """Aggregate over a histogram group: the value at 0-based sorted ``position``."""
    return F.min(F.when(F.col(cum) > position, F.col(value)))


def interpolate(lo: Column, hi: Column, position: Column) -> Column:
    low = F.floor(position)
    high = F.ceil(position)
    return F.when((low == high) | (lo == hi), lo).otherwise((high - position) * lo + (position - low) * hi)


def order_statistics(df: DataFrame, keys: list[str], value: str, bucket_width: float | None = None,
                     weight: str | None = None) -> tuple[DataFrame, DataFrame]:
    """One histogram pass giving what medians and leave-one-out medians need.

    Returns ``(per_value, per_group)``: ``per_value`` has ``keys, value, below``;
    ``per_group`` has ``keys, n, median`` and the values ``_v0``, ``_v1``,
    ``_v2`` at sorted positions ``a``, ``a + 1``, ``a + 2`` with
    ``a = (n - 2) div 2``.
    """
    h = value_histogram(df, keys, value, bucket_width, weight)
    n = F.col("n")
    pos = (n - 1) / 2.0
    a = F.floor((n - 2) / 2.0)
    groups = h.groupBy(*keys).agg(
        F.first("n").alias("n"),
        value_at(F.floor(pos), value).alias("_lo"),
        value_at(F.ceil(pos), value).alias("_hi"),
        value_at(a, value).alias("_v0"),
        value_at(a + 1, value).alias("_v1"),
        value_at(a + 2, value).alias("_v2"),
    )
    groups = groups.withColumn("median", interpolate(F.col("_lo"), F.col("_hi"), (F.col("n") - 1) / 2.0)).drop(
        "_lo", "_hi"
    )
    return h.select(*keys, value, "below"), groups


def exact_median(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Per group: ``n_<out>`` non-NULL values and their interpolated median ``out``."""
    _, groups = order_statistics(df, keys, value)
    return groups.select(*keys, F.col("n").alias(f"n_{out}"), F.col("median").alias(out))


def leave_one_out(per_value: DataFrame, per_group: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Per ``(keys, value)``: the median of the group's values with one row of
    that value removed, in column ``out`` (NULL when nothing remains).

    Removing one of several equal values leaves the same multiset, so the
    result only depends on the value. With ``r`` values below it, position
    ``i`` of the remaining sorted values holds original position ``i`` when
    ``i < r`` and ``i + 1`` otherwise; the remaining median needs original
    positions ``a``, ``a + 1`` and ``a + 2`` only.
    """
    joined = per_value.join(per_group, keys)
    m = F.col("n") - 1
    pos = (m - 1) / 2.0
    base = F.floor((F.col("n") - 2) / 2.0)

    def original(i: Column) -> Column:
        j = F.when(i < F.col("below"), i).otherwise(i + 1) - base
        return F.when(j == 0, F.col("_v0")).when(j == 1, F.col("_v1")).otherwise(F.col("_v2"))

    median = F.when(m <= 0, F.lit(None).cast("double")).otherwise(
        interpolate(original(F.floor(pos)), original(F.ceil(pos)), pos)
    )
    return joined.select(*keys, value, median.alias(out))


def leave_one_out_medians(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    per_value, per_group = order_statistics(df, keys, value)
    return leave_one_out(per_value, per_group, keys, value, out)


def exact_quantiles(df: DataFrame, keys: list[str], values: dict[str, Column], qs: list[float],
                    bucket_width: float | None = None, weight: str | None = None) -> DataFrame:
    """Interpolated quantiles ``qs`` of several value columns per group, in one histogram pass.

    ``values`` maps an output prefix to a value expression (NULL values are
    skipped). Returns ``keys``, ``n_<prefix>`` and ``<prefix>_<k>`` for the
    ``k``-th entry of ``qs``, NULL for groups without values. Counts are
    pre-aggregated per ``(group, value)`` before the shuffle, and only the
    group's distinct values meet in one task.
    """
    carried = [*keys, weight] if weight else keys
    pairs = df.select(
        *carried,
        F.explode(F.array(*[F.struct(F.lit(name).alias("axis"), expr.cast("double").alias("v"))
                            for name, expr in values.items()])).alias("_p"),
    ).select(*carried, "_p.axis", "_p.v").filter(F.col("v").isNotNull() & ~F.isnan("v"))
    h = value_histogram(pairs, keys + ["axis"], "v", bucket_width, weight)
    n = F.col("n")
    aggs = [F.first("n").alias("n")]
    for i, q in enumerate(qs):
        pos = (n - 1) * q
        aggs += [value_at(F.floor(pos), "v").alias(f"_lo{i}"), value_at(F.ceil(pos), "v").alias(f"_hi{i}")]
    per_axis = h.groupBy(*keys, "axis").agg(*aggs)
    for i, q in enumerate(qs):
        per_axis = per_axis.withColumn(f"_q{i}", interpolate(F.col(f"_lo{i}"), F.col(f"_hi{i}"), (F.col("n") - 1) * q))
    out = []
    for name in values:
        is_axis = F.col("axis") == name
        out.append(F.max(F.when(is_axis, F.col("n"))).alias(f"n_{name}"))
        out += [F.max(F.when(is_axis, F.col(f"_q{i}"))).alias(f"{name}_{i}") for i in range(len(qs))]
    return per_axis.groupBy(*keys).agg(*out)
