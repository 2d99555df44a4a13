"""Approximate nearest neighbours by inner product, along shifted Hilbert curves.

Each curve orders all vectors by the Hilbert key of a random projection, shifted by a
random offset, so neighbours that one curve tears apart stay close on another. A query
searches a window of places around its own on every curve; the windows' best rows merge
into one result, scored exactly.

How wide the windows must be depends on the data: it is measured. For a bounded sample
of queries the true neighbours among all rows are computed, and the windows take in the
wanted share of them. Clustered vectors need narrow windows. Vectors without any
structure lie nowhere near their neighbours on a curve, so windows then cover much of
the table, and the result still has the wanted recall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadra.llm.vectors import finite, first_copies, matrix

CURVES = 4
DIMENSIONS = 4
BITS = 8
RECALL = 0.95
SAMPLE_QUERIES = 256
SAMPLE_ROWS = 20_000
BLOCK_ROWS = 20_000
CELLS = 16, 1024
_FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of points with whole coordinates below ``2**bits``.

    From the highest bit down, each coordinate bit picks a half of the current cube; the
    rest of the curve is then seen from that half by mirroring the first axis or swapping
    it with the current one. The bits read off this way form the key in Gray code.
    """
    x = cells.astype(np.int64).copy()
    n, axes = x.shape
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for axis in range(axes):
            upper_half = (x[:, axis] >> bit) & 1 == 1
            swapped = np.where(upper_half, 0, (x[:, 0] ^ x[:, axis]) & lower)
            x[:, 0] ^= np.where(upper_half, lower, swapped)
            x[:, axis] ^= swapped
    gray = np.zeros(n, np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in range(axes):
            gray = (gray << 1) | ((x[:, axis] >> bit) & 1)
    shift = 1
    while shift < bits * axes:  # from Gray code to the number it stands for
        gray ^= gray >> shift
        shift *= 2
    return gray


class Curves:
    """Several curves fitted to a sample of vectors; ``places`` gives each vector's share of the way along each."""

    def __init__(self, sample: np.ndarray, longest: float, curves: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.longest, width = longest, sample.shape[1] + 1
        self.axes = [np.linalg.qr(rng.standard_normal((width, min(DIMENSIONS, width))))[0] for _ in range(curves)]
        self.shifts = [rng.random(a.shape[1]) for a in self.axes]
        full = self._lengthened(sample)
        self.grids = [np.quantile(full @ a, np.linspace(0, 1, 257), axis=0) for a in self.axes]
        self.ends = [np.sort(self._keys(full, i)) for i in range(curves)]

    def _lengthened(self, x: np.ndarray) -> np.ndarray:
        """One more component makes all vectors equally long, so that a larger inner product means a smaller distance."""
        return np.column_stack([x, np.sqrt(np.maximum(0, self.longest**2 - (x**2).sum(axis=1)))])

    def _keys(self, full: np.ndarray, curve: int) -> np.ndarray:
        y, grid = full @ self.axes[curve], self.grids[curve]
        spread = np.column_stack([np.interp(y[:, j], grid[:, j], np.linspace(0, 1, len(grid))) for j in range(y.shape[1])])
        cells = np.minimum((spread + self.shifts[curve]) / 2 * 2**BITS, 2**BITS - 1).astype(np.int64)
        return hilbert_keys(cells, BITS)

    def places(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        if query:  # as long as the longest vector: lengthening changes no order of a query's neighbours
            x = x * (self.longest / np.maximum(np.linalg.norm(x, axis=1), 1e-300))[:, None]
        full = self._lengthened(x)
        return np.column_stack([(np.searchsorted(e, k, "left") + np.searchsorted(e, k, "right")) / 2 / max(1, len(e))
                                for i, e in enumerate(self.ends) for k in (self._keys(full, i),)])


def _best(query_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """``(query, row, score)`` of each query's ``k`` best rows of ``x``, which are in the order of ``ids``."""
    for at in range(0, len(q), 256):
        scores = q[at : at + 256] @ x.T
        for query_id, own, row in zip(query_ids[at : at + 256], q[at : at + 256], scores):
            row[ids == query_id] = -np.inf
            count = min(k, int(np.isfinite(row).sum()))
            if count:
                # Scores of one row may differ in the last bits between blocks, so those of the best are computed alike everywhere.
                last = np.partition(row, len(row) - count)[len(row) - count]
                near = np.flatnonzero(row >= last - 1e-9 * (1 + abs(last)))
                exact = (x[near] * own).sum(axis=1)
                best = np.lexsort((ids[near], -exact))[:k]
                yield from zip([query_id] * len(best), ids[near][best], exact[best])


def _frame(found: list) -> pd.DataFrame:
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def exact_neighbours(data: DataFrame, query_ids: np.ndarray, q: np.ndarray, k: int) -> DataFrame:
    """``query_id, vec_id, score, rank`` of a bounded set of queries against every row."""
    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("vec_id")
            yield _frame(list(_best(query_ids, q, batch["vec_id"].to_numpy(np.int64), matrix(batch["v"], q.shape[1]), k)))

    return _ranked(data.select("vec_id", "v").mapInPandas(searched, _FOUND), k)


def _drawn(df: DataFrame, rows: int, total: int) -> DataFrame:
    return df.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= int(min(1.0, rows / max(1, total)) * (1 << 30)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, curves: int = CURVES, recall: float = RECALL, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id, rank, vec_id, score``.

    Both tables have columns ``vec_id`` and ``embedding``. The score is the inner product in
    double precision; ties go to the smaller ``vec_id``; a row is never a result of the
    query with its own ``vec_id``. At least about ``recall`` of the true neighbours are found.

    Rows without ``vec_id`` and vectors that are null, zero, or hold a null, NaN or infinite
    component take no part; repeated rows count once; other columns are ignored.
    """
    def usable(df: DataFrame) -> DataFrame:
        sound = finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
        return df.where(sound).select("vec_id", F.col("embedding").cast("array<double>").alias("v"))

    data = first_copies(usable(vectors), ["v"], k + 1).checkpoint()
    asked = usable(queries).distinct()
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    width, longest, total = data.agg(F.coalesce(F.max(F.size("v")), F.lit(1)), F.coalesce(F.max(norm), F.lit(1.0)), F.count("*")).first()
    sample = matrix(_drawn(data, SAMPLE_ROWS, total).toPandas()["v"], width)
    fitted = Curves(sample if len(sample) else np.zeros((1, width)), longest, curves)

    # Half a window: the share of the way along the nearest curve that takes in enough of the sample's true neighbours.
    asked_rows = asked.count()
    probe = _drawn(asked, SAMPLE_QUERIES, asked_rows).toPandas()
    truth = exact_neighbours(data, probe["vec_id"].to_numpy(np.int64), matrix(probe["v"], width), k).join(data, "vec_id").select("query_id", "v").toPandas()
    half = 1.0
    if len(truth):
        at = pd.Series(range(len(probe)), index=probe["vec_id"])
        own = fitted.places(matrix(probe["v"], width), query=True)[at[truth["query_id"]].to_numpy()]
        half = float(np.quantile(np.abs(own - fitted.places(matrix(truth["v"], width))).min(axis=1), recall)) + 1 / len(sample)

    # Curves are cut into cells, the steps that windows are made of; large cells are cut again.
    cells = int(np.clip(-(-total // block_rows), *CELLS))
    parts = int(max(1, -(-total // (cells * block_rows))))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cell = np.minimum((fitted.places(matrix(batch["v"], width)) * cells).astype(np.int64), cells - 1)
            for curve in range(curves):
                yield batch.assign(curve=curve, cell=cell[:, curve])

    def sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = fitted.places(matrix(batch["v"], width), query=True)
            first = np.clip(np.floor((at - half) * cells), 0, cells - 1).astype(np.int64)
            last = np.clip(np.floor((at + half) * cells), 0, cells - 1).astype(np.int64)
            for curve in range(curves):
                reach = last[:, curve] - first[:, curve] + 1
                row = np.repeat(np.arange(len(batch)), reach)
                cell = np.concatenate([np.arange(a, b + 1) for a, b in zip(first[:, curve], last[:, curve])] or [[]]).astype(np.int64)
                yield batch.iloc[row].assign(curve=curve, cell=cell)

    def searched(own: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        ids, x = rows["vec_id"].to_numpy(np.int64), matrix(rows["v"], width)
        return _frame(list(_best(own["vec_id"].to_numpy(np.int64), matrix(own["v"], width), ids, x, k)) if len(own) and len(ids) else [])

    schema = "vec_id long, v array<double>, curve int, cell long"
    stored = data.mapInPandas(placed, schema).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
    copies = asked.mapInPandas(sent, schema).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    place = ["curve", "cell", "part"]  # of one type on both sides, or equal keys would land in different tasks
    found = copies.groupBy(*place).cogroup(stored.groupBy(*place)).applyInPandas(searched, _FOUND)
    merged = found.repartition("query_id").dropDuplicates(["query_id", "vec_id"])  # a row may be near on several curves
    return _ranked(merged, k).select("query_id", "rank", "vec_id", "score")
