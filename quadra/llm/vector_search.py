"""Exact top-k inner-product search as a Voronoi nearest-neighbour join.

Data vectors are grouped around pivots, each with its nearest one. A summary of each
group (its radius, and how close its nearest members are to the pivot) bounds the
inner products between any query and the group: for a member ``x`` of the group of
pivot ``p``, ``q.x`` differs from ``q.p`` by at most ``|q| |x - p|``. Each query is then
copied only to the groups whose upper bound reaches the k-th best score that the
summaries already guarantee, every group is searched locally, and the local results
are merged. Large groups are cut into blocks, so no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadra.llm.vectors import first_copies, integer_products, matrix, scaled_integers

# Components times this factor, rounded down, are the integers that are compared.
SCALE = 1024
PIVOTS = 64
BLOCK_ROWS = 20_000


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, n_pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each query: ``query_id, rank, vec_id, score``.

    Both tables have columns ``vec_id`` and ``embedding``. Scores are inner products of
    the scaled integer vectors; ties go to the smaller ``vec_id``; a row is never a
    result of the query with its own ``vec_id``. Vectors that are null or hold a null,
    infinite or NaN component take no part, nor do rows without ``vec_id``; repeated
    rows count once. A query has fewer results where fewer rows exist. Scores that do not
    fit in 64 bits become the nearest number that does.
    """
    spark = vectors.sparkSession
    scaled = scaled_integers(F.col("embedding"), SCALE)
    data = first_copies(vectors.select("vec_id", scaled.alias("v")).where("v is not null and vec_id is not null"), ["v"], k + 1).checkpoint()
    asked = queries.select(F.col("vec_id").alias("query_id"), scaled.alias("q")).where("q is not null and query_id is not null").distinct()

    width, count = data.agg(F.coalesce(F.max(F.size("v")), F.lit(0)), F.count("*")).first()
    kept = min(1.0, 4 * n_pivots / max(1, count))
    sample = data.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= int(kept * (1 << 30))).select("v").limit(16 * n_pivots).toPandas()
    pivots = matrix(sample["v"][:n_pivots], width) if len(sample) else np.zeros((1, width))

    def group(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = matrix(batch["v"], width)
            far = np.sqrt(np.maximum(0, (x**2).sum(axis=1)[:, None] - 2 * x @ pivots.T + (pivots**2).sum(axis=1)))
            nearest = far.argmin(axis=1)
            yield batch.assign(cell=nearest, distance=np.linalg.norm(x - pivots[nearest], axis=1))

    grouped = data.mapInPandas(group, "vec_id long, v array<double>, cell int, distance double").checkpoint()
    place = F.row_number().over(Window.partitionBy("cell").orderBy("distance", "vec_id"))
    nearest = grouped.select("cell", "distance", "vec_id", place.alias("place")).where(F.col("place") <= k + 1)
    cells = (
        grouped.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("rows"))
        .join(nearest.groupBy("cell").agg(F.max("distance").alias("inner"), F.count("*").alias("inner_rows")), "cell")
        .toPandas()  # a row for each pivot
    )
    blocks = np.maximum(1, -(-cells["rows"].to_numpy(np.int64) // block_rows))
    centers = pivots[cells["cell"].to_numpy(np.int64)]

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            q = matrix(batch["q"], width)
            length, middle = np.linalg.norm(q, axis=1)[:, None], q @ centers.T
            slack = 1e-6 * (1 + np.abs(middle) + length * cells["radius"].to_numpy())
            floor = np.where(cells["inner_rows"].to_numpy() > k, middle - length * cells["inner"].to_numpy() - slack, -np.inf).max(axis=1)
            row, cell = np.nonzero(middle + length * cells["radius"].to_numpy() + slack >= floor[:, None])
            row, cell, block = np.repeat(row, blocks[cell]), np.repeat(cell, blocks[cell]), np.concatenate([np.arange(b) for b in blocks[cell]] or [[]])
            yield pd.DataFrame({"query_id": batch["query_id"].to_numpy()[row], "q": batch["q"].to_numpy()[row], "cell": cells["cell"].to_numpy()[cell], "block": block})

    def search(own: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        data = data.sort_values("vec_id", ignore_index=True)
        ids, x, found = data["vec_id"].to_numpy(np.int64), matrix(data["v"], width), []
        for at in range(0, len(own) if len(data) else 0, 256):
            some = own.iloc[at : at + 256]
            scores = integer_products(matrix(some["q"], width), x)
            for query_id, row in zip(some["query_id"], scores):
                others = ids != query_id
                row, own_ids = row[others], ids[others]
                if len(row) > k:  # everything above the k-th best score, and its ties
                    keep = row >= np.partition(row, len(row) - k)[len(row) - k]
                    row, own_ids = row[keep], own_ids[keep]
                best = np.lexsort((own_ids, -row))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": own_ids[best], "score": row[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    block_of = F.element_at(F.create_map(*(F.lit(int(v)) for pair in zip(cells["cell"], blocks) for v in pair)), F.col("cell")) if len(cells) else F.lit(1)
    stored = grouped.select("vec_id", "v", "cell", F.pmod(F.xxhash64("vec_id"), block_of).alias("block"))
    copies = asked.mapInPandas(spread, "query_id long, q array<double>, cell int, block long")
    local = copies.groupBy("cell", "block").cogroup(stored.groupBy("cell", "block")).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return local.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
