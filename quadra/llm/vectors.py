"""Embedding columns as matrices, and exact integer inner products of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def finite(embedding: Column) -> Column:
    """Whether a vector is present and none of its components is null, NaN or infinite."""
    sound = F.forall(embedding, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return F.coalesce(sound, F.lit(False))


def scaled_integers(embedding: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component, kept as doubles so that no size is lost; null for unsound vectors."""

    def floored(x: Column) -> Column:
        nearest = F.rint(x.cast("double") * scale)
        return nearest - F.when(nearest > x.cast("double") * scale, 1.0).otherwise(0.0)

    scaled = F.transform(embedding, floored)
    return F.when(finite(embedding) & finite(scaled), scaled)


def first_copies(vectors: DataFrame, same: list[str], keep: int) -> DataFrame:
    """Of rows that are equal in ``same``, the ``keep`` with the smallest ``vec_id``.

    Equal vectors score alike and ties go to the smaller id, so no other copy can be
    among anyone's ``keep - 1`` best besides itself. Spark applies the limit before it
    shuffles, so even one vector that fills the table never gathers in one task.
    """
    copy = F.row_number().over(Window.partitionBy(*same).orderBy("vec_id"))
    return vectors.distinct().withColumn("copy", copy).where(F.col("copy") <= keep).drop("copy")


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors count as ending in zeros, longer ones are cut."""
    if len(vectors) and all(len(v) == width for v in vectors):
        return np.stack(vectors.to_numpy()).astype(np.float64)
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : min(len(v), width)] = v[:width]
    return out


def integer_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows that hold whole numbers, as 64-bit integers.

    Floating point is exact while every sum stays below 2^53, 64-bit integers below
    2^63; the few larger rows are multiplied as unbounded integers, and products that
    don't fit in 64 bits become the nearest number that does.
    """
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    with np.errstate(over="ignore"):
        largest = np.abs(a).max() * np.abs(b).max(axis=1) * a.shape[1]
    if largest.max() < 2.0**53:
        return np.rint(a @ b.T).astype(np.int64)
    out = np.empty((len(a), len(b)), np.int64)
    small, huge = largest < 2.0**53, largest >= 2.0**62
    out[:, small] = np.rint(a @ b[small].T)
    between = ~small & ~huge
    if between.any():
        out[:, between] = a.astype(np.int64) @ b[between].astype(np.int64).T
    rows = [[int(x) for x in row] for row in a] if huge.any() else []
    for j in np.flatnonzero(huge):
        other = [int(x) for x in b[j]]
        out[:, j] = [max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(row, other)))) for row in rows]
    return out
