"""Arrow columns of texts and number lists, handled in small parts."""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


# Rows handled at once: texts may be long, and a batch from Spark has thousands.
ROWS_AT_ONCE = 256


def small_parts(batches: Iterator[pa.Array], rows: int = ROWS_AT_ONCE) -> Iterator[pa.Array]:
    """The same rows in order, in arrays short enough to hold their results in memory."""
    for batch in batches:
        for at in range(0, max(1, len(batch)), rows):
            yield batch.slice(at, rows)


def parts_by_size(batch: pa.RecordBatch, column: int, size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches whose texts in ``column`` take up to ``size`` bytes more than the longest one."""
    ends = pc.binary_length(batch.column(column)).fill_null(0).to_numpy().cumsum(dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def little_endian(ids: Sequence[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def list_array(parts: Sequence[bytes], dtype: str, arrow_type: pa.DataType) -> pa.ListArray:
    """A list column whose row i holds the numbers stored in ``parts[i]``."""
    width = np.dtype(dtype).itemsize
    offsets = np.zeros(len(parts) + 1, dtype=np.int64)
    np.cumsum([len(p) // width for p in parts], out=offsets[1:])
    values = pa.array(np.frombuffer(b"".join(parts), dtype=dtype), type=arrow_type)
    if offsets[-1] >= 2**31:
        raise ValueError("more than 2^31 numbers in one batch; lower spark.sql.execution.arrow.maxRecordsPerBatch")
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


def rows_of(array: pa.ListArray) -> list[np.ndarray]:
    """The rows of a list column as numpy views; null rows are empty."""
    if not len(array):
        return []
    values = array.values.to_numpy(zero_copy_only=False)
    offsets = array.offsets.to_numpy()
    valid = array.is_valid().to_numpy(zero_copy_only=False)
    return [values[a:b] if ok else values[:0] for a, b, ok in zip(offsets[:-1], offsets[1:], valid)]
