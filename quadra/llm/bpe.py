"""Byte-level BPE encoding and decoding by longest matches with backtracking.

Merging pairs by rank is replaced by a search over the vocabulary: an
Aho-Corasick automaton over the token bytes, written as Latin-1 characters, gives
the longest token at every position of a piece. Tokens are taken from left to
right; two neighbours may stand together only if merging their joined bytes by
rank gives exactly these two tokens again. When a token doesn't fit, its next
shorter prefix is tried, and when none is left, the search steps back. Since a
valid encoding is one whose neighbours are all compatible, and each position is
given up at most once, the result equals merging by rank, in time linear in the
length of the piece.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quadra.llm.chunks import chunk_column
from quadra.llm.memo import Memo, per_process
from quadra.llm.ragged import little_endian, parts_by_size, small_parts

# The public split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct chunks, pieces and token pairs remembered by each Python worker.
MEMO_ENTRIES = 200_000
# Text encoded at once: in more text, more of the chunks are repeated.
BYTES_AT_ONCE = 4 << 20


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64 token, space, rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line.strip())}


def merge_by_rank(piece: bytes, ranks: dict[bytes, int], below: float = math.inf) -> list[int]:
    """The defining encoder: merge the neighbours of lowest joint rank until none ``below`` the given rank is left."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= below:
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[p] for p in parts]


class BytePairEncoder:
    """Encodes text with one vocabulary; keeps bounded caches between calls."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, memo_entries: int = MEMO_ENTRIES):
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
        self._ranks = ranks
        self._bytes = {i: token for token, i in ranks.items()}
        self._size = {i: len(token) for token, i in ranks.items()}
        self._automaton = ahocorasick.Automaton()
        for token, i in ranks.items():
            self._automaton.add_word(token.decode("latin-1"), (len(token) - 1, i))
        self._automaton.make_automaton()
        self._pattern = regex.compile(pattern)
        self._shorter = Memo(self._find_shorter, memo_entries)
        self._halves = Memo(self._find_halves, memo_entries)
        self._fits = Memo(self._find_fit, memo_entries)
        self._pieces = Memo(lambda piece: little_endian(self.encode_piece(piece.encode())), memo_entries)
        self._chunks = Memo(lambda chunk: b"".join(map(self._pieces.__getitem__, self._pattern.findall(chunk))), memo_entries)

    def _find_shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``."""
        full = self._bytes[token]
        return next((self._ranks[full[:n]] for n in range(len(full) - 1, 0, -1) if full[:n] in self._ranks), None)

    def _find_halves(self, token: int) -> list[int]:
        """The two tokens whose merge makes ``token``; none for a single byte, more if earlier merges don't lead to it."""
        full = self._bytes[token]
        return merge_by_rank(full, self._ranks, token) if len(full) > 1 else []

    def _find_fit(self, pair: tuple[int, int]) -> bool:
        """Whether merging the joined bytes of two tokens gives these two again.

        Merges are taken back, the latest first, on both sides of the place where the tokens
        meet. The tokens fit unless two parts that met there had a merge that came sooner than
        the next one on either side.
        """
        left, right = pair
        sooner_than = math.inf
        while True:
            if self._ranks.get(self._bytes[left] + self._bytes[right], sooner_than) < sooner_than:
                return False
            of_left, of_right = self._halves[left], self._halves[right]
            if len(of_left) > 2 or len(of_right) > 2:
                return merge_by_rank(self._bytes[pair[0]] + self._bytes[pair[1]], self._ranks) == list(pair)
            if of_left and (left > right or not of_right):
                sooner_than, left = left, of_left[1]
            elif of_right:
                sooner_than, right = right + 1, of_right[0]  # of equal merges the one further left comes first
            else:
                return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one pre-tokenized piece."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        size, fits, shorter, length = self._size, self._fits, self._shorter, len(piece)
        # Of the tokens from one start, the longest ends last and stays.
        longest = {end - before_end: token for end, (before_end, token) in self._automaton.iter(piece.decode("latin-1"))}
        longest[length] = None
        taken: list[int] = []
        given_up: set[int] = set()
        at, token, last = 0, longest[0], None
        while at < length:
            end = at + size[token]
            if end not in given_up and (last is None or fits[last, token]):
                taken.append(token)
                at, last, token = end, token, longest[end]
                continue
            token = shorter[token]
            while token is None:
                given_up.add(at)
                at -= size[taken[-1]]
                token = shorter[taken.pop()]
                last = taken[-1] if taken else None
        return taken

    def encode_column(self, texts: pa.StringArray) -> pa.ListArray:
        """Ids of each text; a chunk is looked up once however often the texts hold it. Nulls are not allowed."""
        chunks, firsts = chunk_column(texts)
        coded = chunks.dictionary_encode()
        distinct = pa.array(map(self._chunks.__getitem__, coded.dictionary.to_pylist()), pa.large_binary())
        _, ends, data = distinct.take(coded.indices).buffers()
        offsets = np.frombuffer(ends, np.int64)[firsts] // 4 if len(chunks) else firsts
        ids = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, data or pa.py_buffer(b"")])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        return self.encode_column(pa.array([text])).values.to_numpy().tobytes()


class TokenBytes:
    """The bytes of each token of one vocabulary, looked up a column at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = {i: token for token, i in ranks.items()}
        self._tokens = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())

    def decode_column(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The joined bytes of each row's tokens; a null row has none."""
        found = self._tokens.take(ids.flatten())
        if found.null_count:
            raise ValueError("some ids are null or not in the vocabulary")
        lasts = pc.list_value_length(ids).fill_null(0).to_numpy().cumsum(dtype=np.int64)
        _, ends, data = found.buffers()
        offsets = np.frombuffer(ends, np.int64)[np.append(0, lasts)]
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), data]).cast(pa.binary())


class BytePairTokenizer:
    """Column functions that encode and decode with the vocabulary of one rank file.

    The file is read once where the job is defined and travels to the workers
    with it: its size is that of a vocabulary and doesn't depend on the data.
    """

    def __init__(self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
        with open(rank_file, "rb") as f:
            data = f.read()
        shipped = spark.sparkContext.broadcast(data)
        key = ("byte pairs", hash(data), pattern)

        def encoder() -> BytePairEncoder:
            return per_process(key, lambda: BytePairEncoder(parse_ranks(shipped.value), pattern))

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            own = encoder()
            for texts in batches:
                column = pa.RecordBatch.from_arrays([texts.cast(pa.string()).fill_null("")], ["text"])
                for part in parts_by_size(column, 0, BYTES_AT_ONCE):
                    yield own.encode_column(part.column(0))

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token_bytes = per_process(("token bytes", *key[1:]), lambda: TokenBytes(parse_ranks(shipped.value)))
            for ids in small_parts(batches):
                yield token_bytes.decode_column(ids)

        encode.__annotations__ = decode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
        self._encode = F.arrow_udf(encode, "array<int>")
        self._decode = F.arrow_udf(decode, "binary")

    def encode(self, text: Column) -> Column:
        """Token ids of whole texts, ``array<int>``; a null text has the ids of an empty one."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The UTF-8 bytes that token ids stand for; null ids give no bytes and unknown ones fail."""
        return self._decode(ids)
