"""Language identification with error-correcting output codes.

Each language has a codeword of bits, and a binary classifier over byte n-grams
predicts each bit. A text's language is the one whose codeword has the smallest
loss against the predicted bits, where a bit counts by how sure its classifier is
and how well it did in training. With codewords far apart, several classifiers may
err without changing the answer, and a small gap between the two nearest codewords
shows an ambiguous text.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadra.llm.ragged import small_parts
from quadra.llm.sampling import bounded_sample

UNDETERMINED = "und"
FEATURES = 4096
_LETTER = regex.compile(r"\p{L}")
# Multipliers that spread byte pairs and triples over the features.
_PAIR, _TRIPLE = np.uint32(2654435761), np.uint32(2246822519)
_AT_ONCE = 1 << 22


def features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed two- and three-byte sequences, unit length."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    counts = np.zeros(FEATURES)
    for at in range(0, len(data), _AT_ONCE):  # long texts in parts that overlap by two bytes
        b = data[at : at + _AT_ONCE + 2].astype(np.uint32)
        pairs = b[:-1] << np.uint32(8) | b[1:]
        counts += np.bincount(pairs * _PAIR >> np.uint32(20), minlength=FEATURES)
        if len(b) > 2:
            counts += np.bincount((pairs[:-1] << np.uint32(8) | b[2:]) * _TRIPLE >> np.uint32(20), minlength=FEATURES)
    total = counts.sum()
    return np.sqrt(counts / total) if total else counts


def codewords(languages: int, max_bits: int = 31, seed: int = 0) -> np.ndarray:
    """A row of -1 and 1 for each language; every column splits the languages.

    Few languages get every possible split; for more, the best of many random codes
    by its smallest distance between two rows.
    """
    if languages <= 1:
        return np.ones((languages, 1), int)
    if 2 ** (languages - 1) - 1 <= max_bits:
        splits = [(1, *rest) for rest in itertools.product((1, -1), repeat=languages - 1) if -1 in rest]
        return np.array(splits).T
    random = np.random.default_rng(seed)

    def apart(code: np.ndarray) -> int:
        distance = (max_bits - code @ code.T) // 2
        return distance[~np.eye(languages, dtype=bool)].min()

    codes = (random.choice((-1, 1), (languages, max_bits)) for _ in range(500))
    return max((c for c in codes if (abs(c.sum(axis=0)) < languages).all()), key=apart)


@dataclass
class LanguageCode:
    """A trained code: bit classifiers (``weights``, ``bias``) and each bit's ``trust``."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def losses(self, x: np.ndarray) -> np.ndarray:
        """Weighted logistic loss of each language's codeword, for each row of features."""
        margins = x @ self.weights + self.bias
        return np.stack([(np.logaddexp(0, -margins * word) * self.trust).sum(axis=1) for word in self.code], axis=1)


def fit(x: np.ndarray, labels: list[str], rounds: int = 200, rate: float = 0.3, decay: float = 1e-5) -> LanguageCode:
    """Train every bit's logistic classifier at once; languages weigh the same whatever their number of rows."""
    languages = sorted(set(labels))
    own = np.array([languages.index(v) for v in labels], int)
    code = codewords(len(languages))
    target = code[own].astype(np.float32)
    weight = (1 / np.maximum(np.bincount(own, minlength=1), 1)[own] / max(1, len(languages))).astype(np.float32)[:, None]
    values = [np.zeros((FEATURES, code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, rounds + 1 if len(languages) > 1 else 1):
        error = -target * weight / (1 + np.exp(np.clip(target * (x @ values[0] + values[1]), -30, 30)))
        for k, g in enumerate((x.T @ error + decay * values[0], error.sum(axis=0))):
            first, second = moments[k]
            first += 0.1 * (g - first)
            second += 0.001 * (g * g - second)
            values[k] = values[k] - np.float32(rate / (1 - 0.9**step)) * first / (np.sqrt(second * np.float32(1 / (1 - 0.999**step))) + np.float32(1e-8))
    right = (weight * (target * (x @ values[0] + values[1]) > 0)).sum(axis=0)
    trust = np.clip(2 * right - 1, 0.05, 1) if len(languages) > 1 else np.ones(code.shape[1])
    return LanguageCode(languages, code, *values, trust / trust.sum())


def train(labelled: DataFrame, rows_per_language: int = 1000) -> LanguageCode:
    """Fit on ``labelled(doc_id, text, lang)``.

    N-grams are counted over whole texts on the executors; a sample of about
    ``rows_per_language`` rows of each language goes to the driver as features. Rows
    without a letter teach nothing. Without any row, every text is undetermined.
    """
    rows = bounded_sample(labelled.where(F.col("text").rlike(r"\p{L}")), "lang", rows_per_language)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in small_parts(batches):
            yield pa.array([features(t.as_py() or "").astype("<f4").tobytes() for t in texts], pa.binary())

    count.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    drawn = rows.select(F.arrow_udf(count, "binary")("text").alias("x"), "lang").toArrow()
    x = np.frombuffer(b"".join(drawn["x"].to_pylist()), "<f4").reshape(-1, FEATURES)
    return fit(x, drawn["lang"].to_pylist())


def predict(model: LanguageCode, min_gap: float = 0.2) -> Column:
    """``struct<lang, score, ambiguous>`` of a document's ``text``.

    ``lang`` is ``und``, with score 0, for a null text and one without a letter, and
    when no language was learned. ``score`` is the share of the nearest codeword in
    the likelihoods of all; ties go to the first language in order of its name.
    ``ambiguous`` is true where the second nearest codeword comes within ``min_gap``.
    """

    def languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in small_parts(batches):
            out = []
            for text in (t.as_py() for t in texts):
                if not text or not model.languages or not _LETTER.search(text):
                    out.append({"lang": UNDETERMINED, "score": 0.0, "ambiguous": True})
                    continue
                losses = model.losses(features(text)[None, :])[0]
                best = int(losses.argmin())
                share = 1 / np.exp((losses[best] - losses) * len(model.trust)).sum()
                gap = np.partition(losses, 1)[1] - losses[best] if len(losses) > 1 else np.inf
                out.append({"lang": model.languages[best], "score": float(share), "ambiguous": bool(gap < min_gap)})
            yield pa.array(out, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())]))

    languages.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(languages, "struct<lang:string,score:double,ambiguous:boolean>")(F.col("text"))
