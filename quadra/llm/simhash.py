"""Near-duplicate documents by SimHash, found with vantage-point trees.

Fingerprints within ``max_distance`` bits of each other are linked, and linked
documents form groups. Pairs are found exactly:

1. A fingerprint is cut into two halves. Of two fingerprints at most ``d`` bits
   apart, one pair of equal halves is at most ``d // 2`` bits apart, so two searches
   with half the radius over half the bits find every pair. A smaller radius prunes
   far more than a longer fingerprint does.
2. For each half, a vantage-point tree is fitted on a bounded sample. An inner node
   splits by Hamming distance to its vantage point; its leaves are shards.
3. Every fingerprint is stored in the one shard it falls into, and asks in each
   shard that its search ball reaches: a child is pruned when the triangle
   inequality rules out that the ball touches it.
4. Each shard compares its visitors with its residents over all 64 bits and returns
   a star for each local group, never all pairs, so a large group of near copies
   gives as many rows as it has members. The residents and visitors of a large shard
   are cut into blocks that meet in tasks of their own.

Copies share a fingerprint and enter the search once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadra.llm.components import connected_components
from quadra.llm.ragged import small_parts

SEED = 42
HALF_BITS = 32
# Fingerprints stored in a shard, and the largest sample a tree is fitted on.
SHARD_SIZE = 4096
SAMPLE_SIZE = 200_000
# Odd multiplier that spreads fingerprints evenly over blocks.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
# The most residents of a shard that one task compares, on average.
BLOCK_SIZE = 32_768


def simhash(text: str, words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned integer.

    A-Z are lower-cased and words are runs of characters other than ASCII white
    space. A text with fewer words than a shingle is one shingle; no words give 0.
    """
    found = text.encode().lower().split()
    if not found:
        return 0
    if len(found) <= words:
        shingles = [b" ".join(found)]
    else:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    return int.from_bytes(np.packbits(2 * _bit_counts(hashes) > len(hashes), bitorder="little").tobytes(), "little")


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of ``hashes`` have each bit set, lowest bit first."""
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    full = len(bits) // 255 * 255  # sums of 255 bits fit in a byte
    counts = bits[full:].sum(axis=0, dtype=np.int64)
    if full:
        counts += bits[:full].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return counts


def fingerprint(text: Column, words: int = 3) -> Column:
    """SimHash of a text column as a signed ``long`` with the same bits; null is an empty text."""

    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in small_parts(batches):
            yield pa.array(np.array([simhash(t.as_py() or "", words) for t in texts], np.uint64).view(np.int64))

    fingerprints.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(fingerprints, "long")(text)


class VantagePointTree:
    """Shards of unsigned integers by Hamming distance to vantage points.

    Nodes are numbered from the root; ``children`` holds the near and the far child
    of an inner node, or -1 twice for a leaf.
    """

    def __init__(self, sample: np.ndarray, leaf_size: int, seed: int = 0):
        random = np.random.default_rng(seed)
        self.vantage: list[int] = []
        self.radius: list[int] = []
        self.children: list[tuple[int, int]] = []
        waiting = [(np.unique(sample), None, 0)]
        while waiting:
            points, parent, side = waiting.pop()
            node = len(self.vantage)
            if parent is not None:
                self.children[parent] = (node, self.children[parent][1]) if side == 0 else (self.children[parent][0], node)
            self.vantage.append(int(points[random.integers(len(points))]) if len(points) else 0)
            self.radius.append(0)
            self.children.append((-1, -1))
            if len(points) <= leaf_size:
                continue
            distance = np.bitwise_count(points ^ points.dtype.type(self.vantage[node]))
            radius = int(np.median(distance))
            if radius == distance.max():
                radius -= 1
            self.radius[node] = radius
            waiting += [(points[distance <= radius], node, 0), (points[distance > radius], node, 1)]

    def visits(self, points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The leaves that balls of radius ``reach`` around ``points`` touch.

        Returns positions in ``points``, leaves, and whether the leaf holds the point.
        """
        vantage, radius, children = np.array(self.vantage, points.dtype), np.array(self.radius), np.array(self.children)
        at, node, home = np.arange(len(points)), np.zeros(len(points), np.int64), np.ones(len(points), bool)
        done = []
        while len(at):
            leaf = children[node, 0] < 0
            done.append((at[leaf], node[leaf], home[leaf]))
            at, node, home = at[~leaf], node[~leaf], home[~leaf]
            distance = np.bitwise_count(points[at] ^ vantage[node]).astype(np.int64)
            inside = distance <= radius[node]
            near, far = distance - reach <= radius[node], distance + reach > radius[node]
            at, node, home = (np.concatenate(x) for x in (
                (at[near], at[far]), (children[node[near], 0], children[node[far], 1]), (home[near] & inside[near], home[far] & ~inside[far])))
        return tuple(np.concatenate(x) for x in zip(*done))


def local_groups(visitors: np.ndarray, residents: np.ndarray, max_distance: int, block: int = 1 << 22) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what pairs of a visitor and a resident within ``max_distance`` join.

    Returns two arrays: linked fingerprints, and for each the smallest one of its
    local group. Distances are taken in blocks; labels then spread only among
    fingerprints that have a partner.
    """
    step = max(1, block // max(1, len(residents)))

    def near(some: np.ndarray, others: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        for i in range(0, len(some), step):
            rows = slice(i, i + step)
            yield rows, np.bitwise_count(some[rows, None] ^ others[None, :]) <= max_distance

    linked, met = np.zeros(len(visitors), bool), np.zeros(len(residents), bool)
    for rows, close in near(visitors, residents):
        close &= visitors[rows, None] != residents[None, :]
        linked[rows] = close.any(axis=1)
        met |= close.any(axis=0)
    some, others = visitors[linked], residents[met]
    label, other_label = some.copy(), others.copy()
    while len(some):
        before = label.copy(), other_label.copy()
        for rows, close in near(some, others):
            label[rows] = np.minimum(label[rows], np.where(close, other_label[None, :], np.uint64(2**64 - 1)).min(axis=1))
            other_label = np.minimum(other_label, np.where(close, label[rows, None], np.uint64(2**64 - 1)).min(axis=0))
        if (before[0] == label).all() and (before[1] == other_label).all():
            break
    return np.concatenate([some, others]), np.concatenate([label, other_label])


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 2, shard_size: int = SHARD_SIZE,
                      sample_size: int = SAMPLE_SIZE, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Links ``(a, b)`` that connect distinct fingerprints exactly as all pairs within ``max_distance`` would.

    ``fingerprints`` has one ``long`` column ``fingerprint`` without repeats. The
    trees see a sample of about ``sample_size`` of them; every fingerprint is searched.
    A shard with more than ``block_size`` residents, as when very many fingerprints
    share a half, is compared block by block.
    """
    spark = fingerprints.sparkSession
    total = fingerprints.count()
    kept = min(1.0, sample_size / max(1, total))
    drawn = fingerprints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int(kept * (1 << 30))).toPandas()
    sample = drawn["fingerprint"].to_numpy(np.int64).view(np.uint64)
    leaf_size = max(8, int(shard_size * kept))
    trees = spark.sparkContext.broadcast([VantagePointTree(_half(sample, half), leaf_size) for half in (0, 1)])

    def residents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for half, tree in enumerate(trees.value):
                _, leaf, _ = tree.visits(_half(batch["fingerprint"].to_numpy(np.int64).view(np.uint64), half), 0)
                shard, count = np.unique(2 * leaf + half, return_counts=True)
                yield pd.DataFrame({"shard": shard, "residents": count})

    large = {}
    if total > block_size:  # at most one row for each leaf of the trees
        counted = fingerprints.select("fingerprint").mapInPandas(residents, "shard long, residents long").groupBy("shard").agg(F.sum("residents").alias("residents"))
        large = {r.shard: -(-r.residents // block_size) for r in counted.where(F.col("residents") > block_size).collect()}
    blocks = spark.sparkContext.broadcast(large)

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(np.int64)
            for half, tree in enumerate(trees.value):
                at, leaf, home = tree.visits(_half(own.view(np.uint64), half), max_distance // 2)
                yield from _in_blocks(2 * leaf + half, own[at], home, blocks.value)

    def links(shard: pd.DataFrame) -> pd.DataFrame:
        values = shard["fingerprint"].to_numpy(np.int64).view(np.uint64)
        a, b = local_groups(values[shard["visitor"].to_numpy(bool)], values[shard["resident"].to_numpy(bool)], max_distance)
        apart = a != b
        return pd.DataFrame({"a": a[apart].view(np.int64), "b": b[apart].view(np.int64)})

    visits = fingerprints.select("fingerprint").mapInPandas(shards, "shard long, block long, fingerprint long, visitor boolean, resident boolean")
    return visits.groupBy("shard", "block").applyInPandas(links, "a long, b long")


def _in_blocks(shard: np.ndarray, values: np.ndarray, resident: np.ndarray, blocks: dict[int, int]) -> Iterator[pd.DataFrame]:
    """Rows of shards; where ``blocks`` cuts a shard in ``n``, each of ``n`` visitor blocks meets each of ``n`` resident blocks."""
    large = np.isin(shard, list(blocks)) if blocks else np.zeros(len(shard), bool)
    yield pd.DataFrame({"shard": shard[~large], "block": 0, "fingerprint": values[~large], "visitor": True, "resident": resident[~large]})
    for one in np.unique(shard[large]):
        n, here = blocks[one], shard == one
        for stays in (False, True):
            rows = values[here & resident] if stays else values[here]
            part = (rows.view(np.uint64) * _SPREAD >> np.uint64(32)).astype(np.int64) % n
            for other in range(n):
                yield pd.DataFrame({"shard": one, "block": part * n + other if stays else other * n + part, "fingerprint": rows, "visitor": not stays, "resident": stays})


def _half(values: np.ndarray, half: int) -> np.ndarray:
    return (values >> np.uint64(HALF_BITS * half)).astype(np.uint32)


def _first_rows(printed: DataFrame, order: list[str], max_distance: int, **search) -> DataFrame:
    """``fingerprint`` and ``first``, the smallest row of its group by ``order``, for each distinct fingerprint."""
    distinct = printed.groupBy("fingerprint").agg(F.min(F.struct(*order)).alias("own_first")).checkpoint()
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance, **search))
    labelled = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "own_first", F.coalesce("component", "fingerprint").alias("component"))
    first = labelled.groupBy("component").agg(F.min("own_first").alias("first"))
    return labelled.join(first, "component").select("fingerprint", "first")


def near_duplicates(documents: DataFrame, words: int = 3, max_distance: int = 2, **search) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed long) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    between fingerprints at most ``max_distance`` bits apart. Null and empty texts
    share fingerprint 0, which links like any other. Repeated rows stay. A group in
    which every ``doc_id`` is null has a null ``component_id``.
    """
    printed = documents.select("doc_id", F.col("doc_id").isNull().alias("no_id"), fingerprint(F.col("text"), words).alias("fingerprint")).checkpoint()
    first = _first_rows(printed, ["no_id", "doc_id"], max_distance, **search)
    return printed.join(first, "fingerprint").select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def first_of_each_group(documents: DataFrame, words: int = 3, max_distance: int = 2, **search) -> DataFrame:
    """One row of each near-duplicate group, that of the smallest ``doc_id``, with all its columns.

    Of different texts under this ``doc_id``, the one with the smallest hash stays,
    and of equal rows one. A group without any ``doc_id`` keeps one row as well.
    """
    row_key = F.xxhash64("doc_id", "text")
    printed = documents.select("doc_id", F.col("doc_id").isNull().alias("no_id"), row_key.alias("row_key"),
                               fingerprint(F.col("text"), words).alias("fingerprint")).checkpoint()
    kept = _first_rows(printed, ["no_id", "doc_id", "row_key"], max_distance, **search).select("first.row_key").distinct()
    rows = documents.select(F.struct("*").alias("row"), row_key.alias("row_key"))
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
