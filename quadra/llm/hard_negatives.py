"""Hard negatives for contrastive training, found with a sort-tile-recursive R-tree.

An anchor's positives are the rows of its own label that score highest with it. The
hard negatives of a positive are the best rows of other labels whose score lies in a
window just below the positive's.

Rows are packed into tiles by sort-tile-recursion, slab by slab along one coordinate
after the other, and each tile is packed again into leaves of one label. The smallest
box around a tile or leaf bounds the inner product of a query with everything inside:
each coordinate adds the larger, or smaller, of its products with the box's two ends.
Boxes are visited best first, and skipped once they lie outside the score windows or
strictly below the last place of the best rows so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadra.llm.vectors import first_copies, integer_products, matrix, scaled_integers

SCALE = 256
LEAF_ROWS = 256
TILE_ROWS = 50_000
MOST_TILES = 1024
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_FOUND = "anchor_id long, high long, vec_id long, score long"
_REQUEST = "anchor_id long, label long, same boolean, q array<double>, windows array<struct<low:long,high:long>>"


@dataclass
class Slabs:
    """One level of sort-tile-recursion: cuts along ``axis`` and what lies between them."""

    axis: int
    cuts: np.ndarray
    inner: list


def place(packing: Slabs | int, x: np.ndarray) -> np.ndarray:
    """The tile of each row of ``x``."""
    if not isinstance(packing, Slabs):
        return np.full(len(x), packing, np.int64)
    slab = np.searchsorted(packing.cuts, x[:, packing.axis], side="right")
    out = np.zeros(len(x), np.int64)
    for i, inner in enumerate(packing.inner):
        rows = np.flatnonzero(slab == i)
        out[rows] = place(inner, x[rows])
    return out


def pack(x: np.ndarray, tiles: int, numbers: Iterator[int], axis: int = 0) -> Slabs | int:
    """Cut the points ``x`` into about ``tiles`` tiles of equal size."""
    if tiles <= 1 or axis == x.shape[1] or not len(x):
        return next(numbers)
    slabs = int(np.ceil(round(tiles ** (1 / (x.shape[1] - axis)), 9)))
    cuts = np.quantile(x[:, axis], np.arange(1, slabs) / slabs)
    slab = np.searchsorted(cuts, x[:, axis], side="right")
    return Slabs(axis, cuts, [pack(x[slab == i], -(-tiles // slabs), numbers, axis + 1) for i in range(slabs)])


def leaf_order(x: np.ndarray, leaf_rows: int, axis: int = 0) -> np.ndarray:
    """An order of the rows of ``x`` in which every ``leaf_rows`` rows form a compact leaf."""
    leaves = -(-len(x) // leaf_rows)
    if leaves <= 1 or axis == x.shape[1]:
        return np.arange(len(x))
    slabs = int(np.ceil(round(leaves ** (1 / (x.shape[1] - axis)), 9)))
    rows = -(-leaves // slabs) * leaf_rows
    along = np.argsort(x[:, axis], kind="stable")
    parts = [along[i : i + rows] for i in range(0, len(x), rows)]
    return np.concatenate([part[leaf_order(x[part], leaf_rows, axis + 1)] for part in parts])


def product_bounds(q: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each row of ``q`` with any point of each box."""
    up, down = np.maximum(q, 0), np.minimum(q, 0)
    slack = 1e-9 * (1 + np.abs(q) @ np.maximum(np.abs(low), np.abs(high)).T)
    return up @ low.T + down @ high.T - slack, up @ high.T + down @ low.T + slack


class Leaves:
    """The rows of one tile as leaves of at most ``leaf_rows`` rows of one label, with their boxes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, leaf_rows: int = LEAF_ROWS):
        by_label = np.argsort(labels, kind="stable")
        runs = np.split(by_label, np.flatnonzero(np.diff(labels[by_label])) + 1)
        order = np.concatenate([run[leaf_order(x[run], leaf_rows)] for run in runs])
        sizes = [min(leaf_rows, len(run) - i) for run in runs for i in range(0, len(run), leaf_rows)]
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.ids, self.x, self.label = ids[order], x[order], labels[order][self.starts]
        self.low, self.high = np.minimum.reduceat(self.x, self.starts), np.maximum.reduceat(self.x, self.starts)

    def best(self, anchor: int, usable: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], q: np.ndarray,
             windows: list[tuple[int, int]], k: int) -> Iterator[tuple[int, int, int]]:
        """``(window's high end, vec_id, score)`` of the ``k`` best rows in each score window."""
        least, most = bounds
        low, high = (np.array(ends, np.int64) for ends in zip(*windows))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(windows)
        queue = np.flatnonzero(usable)
        queue = queue[np.argsort(-most[queue], kind="stable")]
        step = 1
        while len(queue):
            some, queue = queue[:step], queue[step:]
            step *= 2  # so that a search that can't skip anything needs few steps
            rows = np.concatenate([np.arange(self.starts[i], self.ends[i]) for i in some])
            ids, scores = self.ids[rows], integer_products(q[None, :], self.x[rows])[0]
            for w in range(len(windows)):
                fits = (scores >= low[w]) & (scores <= high[w]) & (ids != anchor)
                held, values = np.append(found[w][0], ids[fits]), np.append(found[w][1], scores[fits])
                best = np.lexsort((held, ~values))[:k]  # ~ reverses the order without overflow
                found[w] = held[best], values[best]
                if len(best) == k:
                    low[w] = max(low[w], values[best][-1])
            queue = queue[((most[queue, None] >= low) & (least[queue, None] <= high)).any(axis=1)]
        for (_, top), (ids, scores) in zip(windows, found):
            yield from zip([top] * len(ids), ids.tolist(), scores.tolist())


class PackedTiles:
    """A table of ``vec_id, label, v`` packed into tiles, to which searches are sent.

    The cuts are fitted to a bounded sample; every row is placed. Tiles above
    ``tile_rows`` rows are cut into blocks, so no task holds more than that.
    """

    def __init__(self, data: DataFrame, tile_rows: int = TILE_ROWS, tiles: int | None = None):
        self.width, total = data.agg(F.coalesce(F.max(F.size("v")), F.lit(0)), F.count("*")).first()
        wanted = tiles or min(MOST_TILES, max(data.sparkSession.sparkContext.defaultParallelism, -(-total // tile_rows)))
        share = min(1.0, 64 * wanted / max(1, total))
        drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= int(share * (1 << 30))
        width = self.width
        self.root = root = pack(matrix(data.where(drawn).select("v").toPandas()["v"], width), wanted, count())

        def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.assign(tile=place(root, matrix(batch["v"], width)))

        def boxes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found: dict[int, tuple] = {}
            for batch in batches:
                x = matrix(batch["v"], width)
                for tile, rows in batch.groupby("tile").indices.items():
                    low, high, n = found.get(tile, (np.inf, -np.inf, 0))
                    found[tile] = np.minimum(low, x[rows].min(axis=0)), np.maximum(high, x[rows].max(axis=0)), n + len(rows)
            yield pd.DataFrame([(t, *box) for t, box in found.items()], columns=["tile", "low", "high", "rows"])

        def joined(parts: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame([(parts["tile"][0], np.min(np.stack(parts["low"]), axis=0), np.max(np.stack(parts["high"]), axis=0), parts["rows"].sum())],
                                columns=["tile", "low", "high", "rows"])

        rows = data.mapInPandas(placed, "vec_id long, label long, v array<double>, tile long").checkpoint()
        box = "tile long, low array<double>, high array<double>, rows long"
        summary = rows.mapInPandas(boxes, box).groupBy("tile").applyInPandas(joined, box).toPandas().sort_values("tile")  # MOST_TILES rows at most
        self.tiles = summary["tile"].to_numpy(np.int64)
        self.low, self.high = matrix(summary["low"], width), matrix(summary["high"], width)
        self.blocks = -(-summary["rows"].to_numpy(np.int64) // tile_rows)
        blocks = F.lit(1)
        for tile, n in zip(self.tiles[self.blocks > 1], self.blocks[self.blocks > 1]):
            blocks = F.when(F.col("tile") == int(tile), int(n)).otherwise(blocks)
        self.rows = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks))

    def search(self, requests: DataFrame, k: int, nearby: bool = False) -> DataFrame:
        """``anchor_id, high, vec_id, score``: the ``k`` best rows of each request in each of its score windows.

        ``requests`` holds ``anchor_id, label, same, q, windows``; with ``same`` only rows of
        the label count, else only those of other labels. ``nearby`` searches just the tile
        that the anchor itself lies in.
        """
        root, width, tiles, low, high, blocks = self.root, self.width, self.tiles, self.low, self.high, self.blocks

        def sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                q = matrix(batch["q"], width)
                if nearby:
                    reached = place(root, q)[:, None] == tiles
                else:
                    least, most = product_bounds(q, low, high)
                    reached = np.zeros(least.shape, bool)
                    for i, windows in enumerate(batch["windows"]):
                        for w in windows:
                            reached[i] |= (most[i] >= w["low"]) & (least[i] <= w["high"])
                row, tile = np.nonzero(reached)
                row, tile, block = np.repeat(row, blocks[tile]), np.repeat(tile, blocks[tile]), np.concatenate([np.arange(n) for n in blocks[tile]] or [[]])
                yield batch.iloc[row].assign(tile=tiles[tile], block=block.astype(np.int64))

        def searched(requests: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(requests) and len(rows):
                leaves = Leaves(rows["vec_id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64), matrix(rows["v"], width))
                for at in range(0, len(requests), 1024):
                    some = requests.iloc[at : at + 1024]
                    q = matrix(some["q"], width)
                    least, most = product_bounds(q, leaves.low, leaves.high)
                    for i, (anchor, label, same, windows) in enumerate(zip(some["anchor_id"], some["label"], some["same"], some["windows"])):
                        windows = [(w["low"], w["high"]) for w in windows]
                        best = leaves.best(anchor, (leaves.label == label) == same, (least[i], most[i]), q[i], windows, k)
                        found += [(anchor, *row) for row in best]
            return pd.DataFrame(found, columns=["anchor_id", "high", "vec_id", "score"]).astype("int64")

        copies = requests.mapInPandas(sent, f"{_REQUEST}, tile long, block long")
        local = copies.groupBy("tile", "block").cogroup(self.rows.groupBy("tile", "block")).applyInPandas(searched, _FOUND)
        place_in_window = F.row_number().over(Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "vec_id"))
        return local.withColumn("rank", place_in_window).where(F.col("rank") <= k)


def _window(low, high):
    return F.struct(F.lit(low).cast("long").alias("low"), F.lit(high).cast("long").alias("high"))


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, lowest_pct: int = 80, scale: int = SCALE,
         tile_rows: int = TILE_ROWS, tiles: int | None = None) -> DataFrame:
    """Hard negatives of each anchor's positives: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables have ``vec_id, label, embedding``. Scores are inner products of the vectors
    times ``scale``, rounded down; higher ones come first, ties by smaller ``vec_id``. An
    anchor's positives are its first other rows of the same label; the negatives of each
    are the first rows of other labels that score at least ``lowest_pct`` percent of the
    positive and no more than it. Fewer rows come back where fewer exist, none for a
    positive without any.

    Rows with a null id, label or vector, or a null, infinite or NaN component, take no
    part; repeated rows count once; vectors of different lengths compare as if padded with
    zeros. Other columns are ignored.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = scaled_integers(F.col("embedding"), scale).alias("v")
        return df.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), v).dropna()

    packed = PackedTiles(first_copies(usable(vectors), ["label", "v"], max(positives, negatives) + 1).checkpoint(), tile_rows, tiles)
    asked = usable(anchors).distinct().select(F.col("vec_id").alias("anchor_id"), "label", F.col("v").alias("q")).checkpoint()

    def positives_from(low, **where) -> DataFrame:
        requests = where.pop("requests", asked).select("anchor_id", "label", F.lit(True).alias("same"), "q", F.array(_window(low, _HIGHEST)).alias("windows"))
        return packed.search(requests, positives, **where)

    # The last positive within the anchor's own tile shows which other tiles are worth a visit.
    near = positives_from(_LOWEST, nearby=True).where(F.col("rank") == positives).select("anchor_id", F.col("score").alias("reached"))
    known = asked.join(near, "anchor_id", "left").withColumn("reached", F.coalesce("reached", F.lit(_LOWEST)))
    best = positives_from(F.col("reached"), requests=known).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()

    # ``lowest_pct`` percent of the score, rounded up, without leaving 64 bits. A score below zero has no window: its share lies above it.
    score = F.col("positive_score")
    lowest = F.expr(f"positive_score div 100 * {lowest_pct} + (positive_score % 100 * {lowest_pct} + 99) div 100")
    windows = best.where(score >= 0).select("anchor_id", _window(lowest, score).alias("w"))
    requests = asked.join(windows.groupBy("anchor_id").agg(F.collect_set("w").alias("windows")), "anchor_id")
    found = packed.search(requests.select("anchor_id", "label", F.lit(False).alias("same"), "q", "windows"), negatives)
    negative = found.select("anchor_id", F.col("high").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return best.join(negative, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
