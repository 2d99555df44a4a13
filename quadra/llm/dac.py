"""Directly addressable codes for token ids.

An id is cut into chunks of eight bits, lowest first. Level k holds the k-th
chunk of every id that has one, and a bitmap that says which of them go on at
level k + 1. A rank directory counts the set bits before every block of the
bitmap, so the place of an id's next chunk is found with one look-up and the
count of at most one block: any id can be read without decoding its neighbours.

Layout of the bytes, all little-endian: number of ids and number of levels
(unsigned 64 and 32 bits), then for each level its length (unsigned 64 bits),
its chunks, its bitmap (absent on the last level) and its rank directory
(unsigned 32 bits for each block).
"""

from __future__ import annotations

import struct

import numpy as np

CHUNK_BITS = 8
BLOCK_BITS = 512


def encode(ids: np.ndarray) -> bytes:
    """The code of ``ids`` (unsigned integers below 2^32)."""
    rest = np.ascontiguousarray(ids, dtype=np.uint32)
    levels = []
    while True:
        chunks = (rest & 0xFF).astype(np.uint8).tobytes()
        more = rest >> CHUNK_BITS
        goes_on = more > 0
        if not goes_on.any():
            levels.append(struct.pack("<Q", len(rest)) + chunks)
            break
        bitmap = np.packbits(goes_on, bitorder="little")
        bitmap = np.pad(bitmap, (0, -len(bitmap) % (BLOCK_BITS // 8)))
        in_block = np.bitwise_count(bitmap).reshape(-1, BLOCK_BITS // 8).sum(axis=1, dtype=np.uint32)
        before = np.concatenate([[0], np.cumsum(in_block)[:-1]]).astype("<u4")
        levels.append(struct.pack("<Q", len(rest)) + chunks + bitmap.tobytes() + before.tobytes())
        rest = more[goes_on]
    return struct.pack("<QI", len(ids), len(levels)) + b"".join(levels)


class AddressableIds:
    """Reads ids from their code, one at a time or all in order."""

    def __init__(self, data: bytes):
        self._n, n_levels = struct.unpack_from("<QI", data)
        at, self._levels = 12, []
        for level in range(n_levels):
            (size,) = struct.unpack_from("<Q", data, at)
            chunks = np.frombuffer(data, np.uint8, size, at + 8)
            at += 8 + size
            bitmap = before = None
            if level < n_levels - 1:
                blocks = -(-size // BLOCK_BITS)
                bitmap = np.frombuffer(data, np.uint8, blocks * BLOCK_BITS // 8, at)
                at += len(bitmap)
                before = np.frombuffer(data, "<u4", blocks, at)
                at += 4 * blocks
            self._levels.append((chunks, bitmap, before))

    def __len__(self) -> int:
        return self._n

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self._n:
            raise IndexError(i)
        value = shift = 0
        for chunks, bitmap, before in self._levels:
            value |= int(chunks[i]) << shift
            if bitmap is None or not bitmap[i >> 3] >> (i & 7) & 1:
                break
            block = i // BLOCK_BITS
            bits = int.from_bytes(bitmap[block * BLOCK_BITS // 8 : (i >> 3) + 1].tobytes(), "little")
            i = int(before[block]) + (bits & ((1 << i % BLOCK_BITS) - 1)).bit_count()
            shift += CHUNK_BITS
        return value

    def all(self) -> np.ndarray:
        """Every id in order, as unsigned 32-bit integers."""
        ids = None
        for chunks, bitmap, _ in reversed(self._levels):
            own = chunks.astype("<u4")
            if bitmap is not None:
                goes_on = np.unpackbits(bitmap, count=len(chunks), bitorder="little").view(bool)
                own[goes_on] |= ids << CHUNK_BITS
            ids = own
        return ids
