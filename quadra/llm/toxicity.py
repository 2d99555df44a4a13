"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of single terms. A factorization machine also
gives each term a short vector, and the product of two terms' vectors is the weight
of meeting them together, so an insult beside the mention of a group can count for
more than both apart. Pairs that were rare or unseen in training get a weight too,
since every vector is learned from all the pairs its term is in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadra.llm.memo import Memo
from quadra.llm.ragged import list_array, rows_of, small_parts
from quadra.llm.sampling import bounded_sample
from quadra.llm.shingles import words_of

# Terms are hashed to 2^22 numbers, so that rare words seldom meet a telling one.
TERM_BITS = 22


def _term(word: str) -> int:
    return xxhash.xxh64_intdigest(word) >> (64 - TERM_BITS)


def _terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    number = Memo(_term, 200_000)
    for texts in small_parts(batches):
        yield list_array([np.array(sorted({number[w] for w in set(words_of(t.as_py()))}), np.int32).tobytes() for t in texts], "<i4", pa.int32())


class Presences:
    """A 0/1 matrix of which terms each document has.

    The most frequent terms are held densely, since they make up most of the presences
    and multiply fastest that way; all others are held as pairs of places.
    """

    def __init__(self, row: np.ndarray, column: np.ndarray, n_rows: int, n_columns: int, n_dense: int = 1024):
        self.shape = (n_rows, n_columns)
        self.common = np.argsort(-np.bincount(column, minlength=n_columns), kind="stable")[:n_dense]
        place = np.full(n_columns, -1)
        place[self.common] = np.arange(len(self.common))
        at = place[column]
        self.dense = np.zeros((n_rows, len(self.common)), np.float32)
        self.dense[row[at >= 0], at[at >= 0]] = 1
        self.row, self.column = row[at < 0], column[at < 0]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each document, the sum of its terms' rows of ``values``."""
        rest = [np.bincount(self.row, v[self.column], self.shape[0]) for v in values.T] if len(self.row) else 0
        return self.dense @ values[self.common] + np.transpose(rest)

    def sums_by_term(self, values: np.ndarray) -> np.ndarray:
        """For each term, the sum of its documents' rows of ``values``."""
        total = np.zeros((self.shape[1], values.shape[1]), np.float32)
        if len(self.row):
            total += np.transpose([np.bincount(self.column, v[self.row], self.shape[1]) for v in values.T])
        total[self.common] = self.dense.T @ values
        return total


@dataclass
class FactorizationMachine:
    """``terms`` are the hashed terms it knows, in order of their weights and factors."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def summands(self) -> np.ndarray:
        """What each term adds to a document's sums: its weight, its squared length and its factors."""
        return np.column_stack([self.weights, (self.factors**2).sum(axis=1), self.factors])

    def margin(self, sums: np.ndarray) -> np.ndarray:
        """Log odds of documents, from the sums of their terms' summands."""
        return self.bias + sums[:, 0] + 0.5 * ((sums[:, 2:] ** 2).sum(axis=1) - sums[:, 1])


def fit(documents: list[np.ndarray], toxic: np.ndarray, n_factors: int = 4, min_association: float = 5.0,
        rounds: int = 400, rate: float = 0.05, decay: float = 1e-5, seed: int = 0) -> FactorizationMachine:
    """Fit on documents given as arrays of distinct hashed terms.

    Every term associated with the label takes part: the z-score of its share among
    toxic and other documents is at least ``min_association``, which keeps out chance.
    Training minimises the logistic loss, both labels weighing the same, with Adam and
    weight decay.
    """
    n, positive = len(documents), float(toxic.sum())
    if not 0 < positive < n:  # one class only: its share is all there is to learn
        return FactorizationMachine(np.zeros(0, np.int64), -8.0 if not positive else 8.0, np.zeros(0), np.zeros((0, n_factors)))
    everything = np.concatenate(documents) if n else np.zeros(0, np.int32)
    terms, place = np.unique(everything, return_inverse=True)
    row = np.repeat(np.arange(n), [len(d) for d in documents])
    seen = np.bincount(place, minlength=len(terms))
    in_toxic = np.bincount(place, weights=toxic[row].astype(float), minlength=len(terms))
    share = seen / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1 / n) * (1 / positive + 1 / (n - positive)))
    z = np.abs(in_toxic / positive - (seen - in_toxic) / (n - positive)) / spread
    kept = np.flatnonzero((z >= min_association) & (seen >= 5))
    column = np.full(len(terms), -1)
    column[kept] = np.arange(len(kept))
    known = column[place] >= 0
    x = Presences(row[known], column[place][known], n, len(kept))

    random = np.random.default_rng(seed)
    y = toxic.astype(np.float32)
    each = np.where(toxic, 0.5 / positive, 0.5 / (n - positive)).astype(np.float32)  # both labels weigh the same
    values = [v.astype(np.float32) for v in (np.zeros(1), np.zeros(len(kept)), 0.01 * random.standard_normal((len(kept), n_factors)))]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, rounds + 1):
        model = FactorizationMachine(terms[kept], values[0][0], *values[1:])
        sums = x.sums(model.summands())
        error = (1 / (1 + np.exp(-np.clip(model.margin(sums), -30, 30))) - y) * each
        by_term = x.sums_by_term(np.column_stack([error, error[:, None] * sums[:, 2:]]).astype(np.float32))
        gradients = [np.array([error.sum()]), by_term[:, 0] + decay * values[1],
                     by_term[:, 1:] - by_term[:, :1] * values[2] + decay * values[2]]
        for k, g in enumerate(gradients):
            first, second = moments[k]
            first += 0.1 * (g - first)
            second += 0.001 * (g * g - second)
            values[k] = values[k] - np.float32(rate / (1 - 0.9**step)) * first / (np.sqrt(second * np.float32(1 / (1 - 0.999**step))) + np.float32(1e-8))
    return FactorizationMachine(terms[kept], values[0][0], *values[1:])


def _distinct_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, toxic``: one labelled document of each text, with the label that most of its copies have."""
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"))
    labelled = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).join(texts, "doc_id")
    return labelled.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), (F.avg("toxic") >= 0.5).cast("int").alias("toxic")).select("doc_id", "toxic")


def train(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> FactorizationMachine:
    """Fit on ``documents(doc_id, text)`` and ``labels(doc_id, toxic)``.

    At most about ``max_rows`` labels are drawn, half of them of each value where there
    are as many. They are drawn from distinct texts, so that a much-copied document
    counts once and its ordinary words don't pass for telling ones. That many ids may be
    broadcast, so texts aren't shuffled. Terms are counted over whole texts on the
    executors and reach the driver as numbers. Without labelled documents, nothing
    counts as toxic.
    """
    drawn = F.broadcast(bounded_sample(_distinct_texts(documents, labels).checkpoint(), "toxic", max_rows // 2))
    _terms.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    rows = documents.select("doc_id", "text").join(drawn, "doc_id").select(F.arrow_udf(_terms, "array<int>")("text").alias("terms"), "toxic").toArrow()
    return fit(rows_of(rows["terms"].combine_chunks()), rows["toxic"].to_numpy() == 1)


def score(model: FactorizationMachine) -> Column:
    """Probability, from 0 to 1, that a document's ``text`` is toxic; null is an empty text."""
    columns = {int(t): i for i, t in enumerate(model.terms)}
    summands = model.summands()

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        column = Memo(lambda word: columns.get(_term(word), -1), 400_000)
        for texts in small_parts(batches):
            sums = np.zeros((len(texts), summands.shape[1]))
            for i, text in enumerate(texts):
                known = {column[w] for w in set(words_of(text.as_py()))} - {-1}
                sums[i] = summands[sorted(known)].sum(axis=0)
            yield pa.array(1 / (1 + np.exp(-np.clip(model.margin(sums), -500, 500))))

    scores.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(scores, "double")(F.col("text"))
