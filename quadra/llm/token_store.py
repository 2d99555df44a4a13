"""Token-id files of a corpus in document order, with random access to any token.

A store is a folder of Parquet files, written and committed by Spark, so a lost
executor leaves no half-written file behind. Each row is a segment: the ids of a
run of whole documents as one directly addressable code (:mod:`quadra.llm.dac`),
with the documents' ids and the offset of each one's first token. Segments follow
each other by ``(part, segment)``, documents by ascending ``doc_id``.

Codes are stored as they are, without compression, so that :func:`tokens_at` looks a
token up in its segment without decoding the others.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quadra.llm import dac
from quadra.llm.chunks import chunk_column
from quadra.llm.memo import per_process
from quadra.llm.ragged import little_endian, parts_by_size

# A segment is closed by the document that takes it over this many tokens.
SEGMENT_TOKENS = 1 << 20
# Distinct chunks remembered by each Python worker, and the longest of them.
MEMO_ENTRIES = 400_000
MEMO_BYTES = 64
# New words joined to one text: the tokenizer takes longer for each word of a very long text.
WORDS_AT_ONCE = 100

SEGMENT_SCHEMA = "part int, segment int, start_in_part long, n_tokens long, doc_ids array<long>, offsets array<long>, code binary"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_le binary"


class ChunkedTokenizer:
    """Encodes whole texts with a byte-level tokenizer, each distinct chunk once.

    Words that are new in a batch of texts go to the tokenizer joined to longer texts. Since
    the bytes of its tokens are those of the text, their lengths show where each word ends.
    """

    def __init__(self, definition: str, memo_entries: int = MEMO_ENTRIES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        vocabulary = self._tokenizer.get_vocab()
        self._bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self._bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]  # a character for each byte
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.large_binary())
        self._memo_entries = memo_entries

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        return [little_endian(e.ids) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        """Ids of texts that start with white space and end with something else."""
        texts = words.to_pylist()
        data = b"".join(self._encode_all(["".join(texts[i : i + WORDS_AT_ONCE]) for i in range(0, len(texts), WORDS_AT_ONCE)]))
        token_ends = self._bytes[np.frombuffer(data, "<u4")].cumsum()
        word_ends = pc.binary_length(words).to_numpy().cumsum(dtype=np.int64)
        offsets = np.append(0, 4 * (np.searchsorted(token_ends, word_ends) + 1))
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(data)])

    def encode(self, texts: list[str] | pa.StringArray) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        chunks, firsts = chunk_column(pa.array(texts, pa.string()))
        coded = chunks.dictionary_encode()
        distinct = coded.dictionary
        places = pc.index_in(distinct, self._known).fill_null(-1).to_numpy().copy()
        new = np.flatnonzero(places < 0)
        fresh = distinct.take(pa.array(new))
        # Only white space of every split pattern separates a word from the one before it.
        words = pc.and_(pc.match_substring_regex(fresh, "^[\t-\r ]"), pc.equal(fresh, pc.utf8_rtrim_whitespace(fresh)))
        others = fresh.filter(pc.invert(words))
        fresh_ids = [self._encode_words(fresh.filter(words)), pa.array(self._encode_all(others.to_pylist()), pa.large_binary())]
        places[new[np.argsort(pc.invert(words), kind="stable")]] = len(self._known) + np.arange(len(new))
        ids = pa.concat_arrays([self._known_ids, *fresh_ids])
        coded_ids = ids.take(pa.array(places[coded.indices]))
        self._remember(pa.concat_arrays([fresh.filter(words), others]), pa.concat_arrays(fresh_ids))
        ends = np.frombuffer(coded_ids.buffers()[1], np.int64)[firsts].tolist()
        data = memoryview(coded_ids.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]

    def _remember(self, chunks: pa.StringArray, ids: pa.LargeBinaryArray) -> None:
        """Keep short chunks while there is room: long ones seldom return."""
        room = self._memo_entries - len(self._known)
        if room > 0:
            short = np.flatnonzero(pc.less_equal(pc.binary_length(chunks), MEMO_BYTES))[:room]
            self._known = pa.concat_arrays([self._known, chunks.take(pa.array(short))])
            self._known_ids = pa.concat_arrays([self._known_ids, ids.take(pa.array(short))])


def write_token_store(documents: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0,
                      segment_tokens: int = SEGMENT_TOKENS, bytes_at_once: int = 8 << 20) -> None:
    """Write the token ids of ``documents(doc_id, text)`` to the new folder ``folder``.

    ``end_id`` follows each document's ids. A null text is an empty one. Rows with
    equal ``doc_id`` all stay, ordered by text; null ids come first. An empty table
    gives a store without segments.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())  # the size of a vocabulary
    key = ("tokenizer", tokenizer_file, hash(definition.value))
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = per_process(key, lambda: ChunkedTokenizer(definition.value))
        part, segment, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, pieces, offsets = [], [], [0]

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(pieces), "<u4")
            row = {"part": part, "segment": segment, "start_in_part": start, "n_tokens": len(ids), "doc_ids": doc_ids, "offsets": offsets[:-1],
                   "code": dac.encode(ids)}
            return pa.RecordBatch.from_pylist([row], schema=arrow_schema)

        for batch in batches:
            for rows in parts_by_size(batch, 1, bytes_at_once):
                for doc_id, ids in zip(rows.column(0).to_pylist(), tokenizer.encode(rows.column(1).fill_null(""))):
                    doc_ids.append(doc_id)
                    pieces += (ids, end)
                    offsets.append(offsets[-1] + len(ids) // 4 + 1)
                    if offsets[-1] >= segment_tokens:
                        yield closed()
                        segment, start = segment + 1, start + offsets[-1]
                        doc_ids, pieces, offsets = [], [], [0]
        if doc_ids:
            yield closed()

    arrow_schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("start_in_part", pa.int64()), ("n_tokens", pa.int64()),
                              ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("code", pa.binary())])
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.option("compression", "uncompressed").parquet(folder)


def _segments(spark: SparkSession, folder: str) -> DataFrame:
    """The segments of a store, each with ``segment_start``, the number of tokens before it.

    Only the sums of the parts are broadcast: one row for each task that wrote the store.
    """
    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(folder)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    before = F.sum("in_part").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("part", F.coalesce(before, F.lit(0)).alias("part_start"))
    return stored.join(F.broadcast(starts), "part").withColumn("segment_start", F.col("part_start") + F.col("start_in_part"))


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of a store: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids_le``, its ids as little-endian unsigned 32-bit integers.

    Codes are decoded where they are read, without a shuffle.
    """

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                (row,) = batch.slice(at, 1).to_pylist()
                ids = dac.AddressableIds(row["code"]).all()
                cuts = [*row["offsets"], len(ids)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array([row["segment_start"] + a for a in row["offsets"]], pa.int64()),
                    "n_tokens": pa.array([b - a for a, b in zip(cuts, cuts[1:])], pa.int64()),
                    "ids_le": pa.array([ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                })

    return _segments(spark, folder).select("doc_ids", "offsets", "code", "segment_start").mapInArrow(unpacked, DOCUMENT_SCHEMA)


def tokens_at(positions: DataFrame, folder: str) -> DataFrame:
    """``position, token_id`` for each distinct ``position`` of a store, counted from 0 over all documents.

    Null positions and those outside the store are left out. Each token is looked up in
    its segment's code; its neighbours are not decoded. A segment is asked for at most as
    many positions as it has tokens.
    """
    segments = _segments(positions.sparkSession, folder)

    def bucket(position: Column) -> Column:
        return F.floor(position / SEGMENT_TOKENS)

    last = F.col("segment_start") + F.col("n_tokens") - 1
    places = segments.select("part", "segment", "segment_start", last.alias("last"), F.explode(F.sequence(bucket(F.col("segment_start")), bucket(last))).alias("bucket"))
    asked = positions.select(F.col("position").cast("long").alias("position")).distinct().withColumn("bucket", bucket(F.col("position")))
    found = asked.join(places, "bucket").where(F.col("position").between(F.col("segment_start"), F.col("last")))
    wanted = found.groupBy("part", "segment", "segment_start").agg(F.collect_list("position").alias("positions"))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                (row,) = batch.slice(at, 1).to_pylist()
                ids = dac.AddressableIds(row["code"])
                yield pa.RecordBatch.from_pydict({
                    "position": pa.array(row["positions"], pa.int64()),
                    "token_id": pa.array([ids[p - row["segment_start"]] for p in row["positions"]], pa.int64()),
                })

    codes = positions.sparkSession.read.schema(SEGMENT_SCHEMA).parquet(folder).select("part", "segment", "code")
    return codes.join(wanted, ["part", "segment"]).select("code", "segment_start", "positions").mapInArrow(looked_up, "position long, token_id long")
