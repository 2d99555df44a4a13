"""Bounded caches that live as long as a Python worker process."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any


class Memo(dict):
    """Remembers ``make(key)`` for the first ``limit`` distinct keys.

    Word frequencies in text are so skewed that the first distinct keys are the
    ones that keep returning; later rare keys are computed again instead of
    being kept, so memory stays bounded on any input.
    """

    def __init__(self, make: Callable[[Any], Any], limit: int):
        super().__init__()
        self._make = make
        self._limit = limit

    def __missing__(self, key):
        value = self._make(key)
        if len(self) < self._limit:
            self[key] = value
        return value


_PER_PROCESS: dict = {}


def per_process(key: Any, make: Callable[[], Any]) -> Any:
    """One ``make()`` per key and worker process, reused by later tasks.

    Only the latest object of each kind (the key's first part) is kept.
    """
    kind = key[0]
    if _PER_PROCESS.get(kind, (None,))[0] != key:
        _PER_PROCESS[kind] = (key, make())
    return _PER_PROCESS[kind][1]
