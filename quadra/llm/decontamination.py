"""Benchmark items that stand inside documents, found by MinHash containment search.

A test item of forty words may stand in a document of twenty thousand, so their
Jaccard similarity says nothing; what counts is the share of the item's shingles
that the document holds. Documents are therefore partitioned by size, and each
size class has its own signature: the hash range is cut into twice as many bins as
the class has shingles at most, and the smallest shingle hash of each bin is kept.
A shared shingle then survives as its bin's minimum with a probability of at least
0.78 whatever the length of the document, and one common minimum makes a candidate.
Items of fewer than ``EXACT_BELOW`` shingles, for which a few lost minima would
matter, are looked up among all shingles of the document instead. Longer items are
missed with a probability below ``0.22 ** (threshold * EXACT_BELOW)``, under one in
ten million at the defaults. Candidates are verified by exact shingle containment.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadra.llm.memo import per_process
from quadra.llm.ragged import small_parts
from quadra.llm.shingles import hash_shingles, hash_words, words_of
from quadra.sources.files import new_output_dir

SHINGLE_WORDS = 5
THRESHOLD = 0.8
EXACT_BELOW = 14
# Items searched in one pass over the documents.
BLOCK_ITEMS = 20_000
MATCHES = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))


def _word_shingles(words: list[str], length: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[i:] for i in range(length))))


def bin_minima(sorted_hashes: np.ndarray, size_class: int) -> np.ndarray:
    """The smallest hash in each of ``2 ** (size_class + 1)`` equal bins of the hash range."""
    bins = sorted_hashes >> np.uint64(63 - size_class)
    return sorted_hashes[np.concatenate([[True], bins[1:] != bins[:-1]])] if len(bins) else sorted_hashes


class ContainmentIndex:
    """Signatures of a block of test items, by the size class of the documents searched.

    Items shorter than a shingle are one shingle of their own length. Items
    without a word are left out: they stand in no document.
    """

    def __init__(self, items: list[tuple[int, str | None]], words: int = SHINGLE_WORDS, threshold: float = THRESHOLD):
        self._threshold = threshold
        self._items = [(i, found, min(words, len(found))) for i, found in ((i, words_of(text)) for i, text in items) if found]
        self._hashes = [np.unique(hash_shingles(hash_words(found), length)) for _, found, length in self._items]
        self.lengths = sorted({length for _, _, length in self._items})
        self._tables: dict[tuple[int, int], tuple[np.ndarray, dict[int, list[int]]]] = {}

    def _table(self, length: int, size_class: int) -> tuple[np.ndarray, dict[int, list[int]]]:
        """Sorted hashes to look up for documents of one class, and the items behind each; class -1 has the short items."""
        if (length, size_class) not in self._tables:
            items = defaultdict(list)
            for k, hashes in enumerate(self._hashes):
                if self._items[k][2] == length and (len(hashes) < EXACT_BELOW) == (size_class < 0):
                    for h in (hashes if size_class < 0 else bin_minima(hashes, size_class)).tolist():
                        items[h].append(k)
            self._tables[length, size_class] = np.array(sorted(items), np.uint64), items
        return self._tables[length, size_class]

    def _candidates(self, hashed: np.ndarray) -> set[int]:
        found: set[int] = set()
        for length in self.lengths:
            hashes = np.unique(hash_shingles(hashed, length))
            if not len(hashes):
                continue
            size_class = int(len(hashes) - 1).bit_length()
            for signature, (known, items) in ((hashes, self._table(length, -1)), (bin_minima(hashes, size_class), self._table(length, size_class))):
                if len(known):
                    place = np.minimum(np.searchsorted(known, signature), len(known) - 1)
                    for h in signature[known[place] == signature].tolist():
                        found.update(items[h])
        return found

    def search(self, text: str | None) -> list[dict]:
        """The items contained in ``text``, with the share of their shingles that it holds."""
        words = words_of(text)
        own: dict[int, set] = {}
        matches = []
        for k in sorted(self._candidates(hash_words(words))):
            item_id, item_words, length = self._items[k]
            if length not in own:
                own[length] = _word_shingles(words, length)
            shingles = _word_shingles(item_words, length)
            containment = len(shingles & own[length]) / len(shingles)
            if containment >= self._threshold:
                matches.append({"item_id": item_id, "containment": containment})
        return matches


def _search_blocks(documents: DataFrame, benchmark: DataFrame, words: int, threshold: float, block_items: int) -> tuple[DataFrame | None, Column]:
    """Search ``benchmark`` in blocks of about ``block_items`` items.

    The benchmark is the query set. Each block is released before the next one is collected,
    so what the driver and the workers hold is bounded however large the benchmark is. The
    matches of all blocks but the last are written and returned as ``doc_id, digest, item_id,
    containment``, with the digest of the text; None if there is one block. The last block
    becomes a column with the items that ``text`` holds.
    """
    spark = documents.sparkSession
    blocks = max(1, -(-benchmark.count() // block_items))
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    written = []
    for block in range(blocks):
        rows = benchmark.where(block_of == block).select("item_id", "text").collect()
        items = spark.sparkContext.broadcast([(r.item_id, r.text) for r in rows])
        search = _search(items, words, threshold)
        if block < blocks - 1:
            written.append(new_output_dir(spark, "benchmark_matches"))
            matched = documents.select("doc_id", "text", search.alias("items")).select("doc_id", "text", F.inline("items"))
            matched.select("doc_id", F.sha2("text", 256).alias("digest"), "item_id", "containment").write.parquet(written[-1])
            items.destroy()
    return spark.read.parquet(*written) if written else None, search


def _search(items: Broadcast, words: int, threshold: float) -> Column:
    key = ("benchmark", uuid.uuid4().hex)

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = per_process(key, lambda: ContainmentIndex(items.value, words, threshold))
        for texts in small_parts(batches):
            yield pa.array([index.search(t.as_py()) for t in texts], MATCHES)

    search.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(search, "array<struct<item_id:long,containment:double>>")(F.col("text"))


def contained_items(documents: DataFrame, benchmark: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD,
                    block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Pairs ``(doc_id, item_id, containment)`` of documents and the test items they hold.

    ``containment`` is the share of the item's distinct ``words``-word shingles that
    stand in the document, at least ``threshold``. Null and empty texts match nothing;
    repeated rows of either table each give their own pairs. Documents are neither
    shuffled nor copied, but read once for each block of the benchmark.
    """
    earlier, last = _search_blocks(documents, benchmark, words, threshold, block_items)
    found = documents.select("doc_id", last.alias("items")).select("doc_id", F.inline("items"))
    return found if earlier is None else found.unionByName(earlier.drop("digest"))


def without_contamination(documents: DataFrame, benchmark: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD,
                          block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The documents that hold no test item, with all their columns."""
    earlier, last = _search_blocks(documents, benchmark, words, threshold, block_items)
    if earlier is not None:
        found = earlier.select("digest").distinct()
        documents = documents.join(found, F.sha2("text", 256) == found["digest"], "left_anti")
    return documents.where(F.size(last) == 0)
