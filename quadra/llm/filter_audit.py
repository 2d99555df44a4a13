"""Audit of filters that remove documents one after another, in any order.

What a filter removes depends on those before it. Documents are counted once by the
exact combination of filters they fail; every order of the filters follows from those
counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A text shared by more rows than this is compared by several tasks.
PART_ROWS = 10_000
_COUNTS = ["rows", "good", "toxic"]
_RESULT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
           "good_lost long, toxic_lost long, shapley long")


def text_filters(text: Column, min_words: int = 200, min_distinct_pct: int = 50, max_capitals_pct: int = 2,
                 symbols: str = "#$%&*|") -> dict[str, Column]:
    """Failure conditions by letter: too few words, too repetitive, too many capitals, odd symbols.

    Words are runs of characters other than ASCII white space, with case.
    """
    words = F.filter(F.split(F.translate(text, "\t\n\x0b\x0c\r", " " * 5), " "), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < min_words,
        "B": 100 * F.size(F.array_distinct(words)) < min_distinct_pct * F.size(words),
        "C": 100 * capitals > max_capitals_pct * F.length(text),
        "D": F.length(F.translate(text, symbols, "")) < F.length(text),
    }


def repeated_texts(texts: DataFrame) -> DataFrame:
    """The rows of ``texts(doc_id, hash, text, ...)`` whose text a smaller ``doc_id`` has too.

    Only rows whose hash occurs again are compared, each with one row for every distinct
    text of that hash: the smallest id that has it. So a text that fills much of the table
    is compared in many parts, and no pairs of copies are formed.
    """
    again = texts.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select(
        F.col("hash"), F.ceil(F.col("n") / PART_ROWS).cast("int").alias("parts"))
    suspects = texts.join(again, "hash").where("doc_id is not null")
    first = suspects.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id"), F.max("parts").alias("parts"))
    first = first.select(F.col("hash").alias("h"), F.col("text").alias("t"), "first_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("s"))
    same = (F.col("hash") == F.col("h")) & (F.col("slice") == F.col("s")) & (F.col("text") == F.col("t")) & (F.col("first_id") < F.col("doc_id"))
    return suspects.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.col("parts"))).join(first, same, "left_semi").drop("parts", "slice")


def _orders(filters: str):
    """Per-part figures of every order of ``filters`` from its counts by combination."""
    orders = ["".join(o) for o in permutations(filters)]
    bit = {name: 1 << i for i, name in enumerate(filters)}
    sets = np.arange(1 << len(filters))

    def computed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, combinations in zip(batch["part"], batch["combinations"]):
                rows, good, toxic = np.zeros((3, len(sets)), np.int64)
                for c in combinations:
                    rows[c["failed"]], good[c["failed"]], toxic[c["failed"]] = (c[name] for name in _COUNTS)
                # Over all orders, a filter removes a document it fails once for every order in which it comes first of those failed.
                size = np.array([bin(s).count("1") for s in sets])
                every = {f: int(sum(rows[s] * factorial(len(filters)) // size[s] for s in sets if s & b)) for f, b in bit.items()}
                out = []
                for order in orders:
                    before = 0
                    for step, name in enumerate(order, 1):
                        failing, earlier = sets & bit[name] > 0, sets & before > 0
                        here = failing & ~earlier
                        before |= bit[name]
                        out.append((part, order, step, rows[sets & before == 0].sum(), rows[here].sum(), rows[failing & earlier].sum(),
                                    rows[bit[name]], good[here].sum(), toxic[here].sum(), every[name]))
                yield pd.DataFrame(out, columns=[c.split()[0] for c in _RESULT.split(", ")])

    return computed


def audit(documents: DataFrame, labels: DataFrame, part: str = "source", repeats: str = "E") -> DataFrame:
    """What each filter removes at each step, for every value of ``part`` and every order of the filters.

    ``documents`` has ``doc_id``, ``text`` and ``part``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``. The filters are those of :func:`text_filters` and
    ``repeats``, which removes texts that a smaller ``doc_id`` anywhere in the table has
    too. Returns ``part, filter_order, step`` and, within the part, documents ``kept`` after
    the step, ``removed`` by it, ``redundant`` (failing, but removed earlier),
    ``unique_fails`` (failing nothing else), ``good_lost`` and ``toxic_lost`` (removed here,
    by label) and ``shapley``, the filter's removals summed over all orders.

    Null texts and parts count as empty. Rows without ``doc_id`` count, but have neither
    labels nor smaller ids. Repeated rows count each; equal ids are not smaller. Several
    labels of one id count as the greatest. Other columns are ignored; an empty table
    gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text.alias("text"), F.xxhash64(text).alias("hash"))
    filters = text_filters(F.col("text"))
    failed = sum(F.when(c, 1 << i).otherwise(0) for i, c in enumerate(filters.values()))
    row = ["doc_id", "part", "hash"]
    failures = texts.select(*row, failed.alias("failed"), F.lit(1).alias("rows"))
    copies = repeated_texts(texts).select(*row).distinct().withColumn("failed", F.lit(1 << len(filters))).withColumn("rows", F.lit(0))
    sets = failures.unionByName(copies).groupBy(*row).agg(F.bit_or("failed").alias("failed"), F.sum("rows").alias("rows"))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    labelled = sets.join(marks.where("doc_id is not null"), "doc_id", "left")
    counts = labelled.groupBy("part", "failed").agg(
        F.sum("rows").alias("rows"), *(F.sum(F.col("rows") * F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")))
    combinations = counts.groupBy("part").agg(F.collect_list(F.struct("failed", *_COUNTS)).alias("combinations"))
    return combinations.mapInPandas(_orders("".join(filters) + repeats), _RESULT)
