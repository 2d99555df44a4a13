"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Every linked node with the smallest node it is connected to: ``(node, component)``.

    ``links`` has columns ``a`` and ``b`` of one orderable type. In each round every
    node hands its larger neighbours over to its smallest one, then every node
    points at its smallest smaller neighbour, which shortens all paths towards the
    smallest node of a component; the links are stars after a number of rounds
    that grows with the logarithm of their size. Only links are shuffled, minima
    are pre-aggregated, and each round is written to the checkpoint folder, so a
    lost executor costs one round at most.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    for _ in range(max_rounds):
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("next")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("next")))
        least = both.groupBy("node").agg(F.min("next").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.where("next > node").join(least, "node").select(F.col("next").alias("high"), F.col("least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        hooked = large.join(least, "high")
        small = hooked.select("high", F.col("least").alias("low")).unionByName(
            hooked.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))).distinct().checkpoint()
        changed = small.exceptAll(edges).limit(1).count() or small.count() != edges.count()
        edges = small
        if not changed:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
    raise RuntimeError(f"the components did not settle in {max_rounds} rounds")
