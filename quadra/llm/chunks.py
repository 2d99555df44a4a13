"""Splitting text before white space without changing its pre-tokenization.

Byte-level BPE splits text into pieces before merging. No piece reaches from a
character that isn't white space into white space behind it, and the last white-space
character before a word never belongs to the white space before it. Text can
therefore be cut in these places, and each distinct chunk, mostly a space with the word
after it, is encoded once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Visible ASCII characters, and first bytes of longer ones unless some white space begins with them too.
_SOLID = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])


def chunk_column(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """The chunks of all texts in one column, and the places where each text begins and the last one ends in it.

    Chunks keep their white space. They share the memory of ``texts``, which may not hold nulls.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    following = np.append(data[1:], np.uint8(0))
    following[offsets[1:] - 1] = 0  # nothing follows the end of a text
    spaces = np.flatnonzero(_SPACE[data])
    begins = np.zeros(len(data) + 1, bool)
    begins[spaces[_SOLID[data[spaces - 1]] | _SOLID[following[spaces]]]] = True
    begins[offsets] = True
    cuts = np.flatnonzero(begins).astype(np.int32)
    return pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)), np.searchsorted(cuts, offsets)
