"""Hashed word shingles of whole texts."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from quadra.llm.memo import Memo

_WORD = re.compile(r"\w+")
# Odd multiplier that tells a shingle's words apart by place, and the finishing multipliers.
_PLACE = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_word_hash = Memo(lambda word: xxhash.xxh64_intdigest(word), 400_000)


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters, digits and underscores."""
    return _WORD.findall(text.lower()) if text else []


def hash_words(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(_word_hash.__getitem__, words), np.uint64, len(words))


def hash_shingles(words: np.ndarray, length: int) -> np.ndarray:
    """A well-mixed 64-bit hash of every run of ``length`` hashed words, in text order."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = words[:n].copy()
    for i in range(1, length):
        h *= _PLACE
        h += words[i : i + n]
    h ^= h >> np.uint64(30)
    h *= _MIX[0]
    h ^= h >> np.uint64(27)
    h *= _MIX[1]
    h ^= h >> np.uint64(31)
    return h
