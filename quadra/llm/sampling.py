"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def bounded_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, or all where there are fewer.

    Rows are drawn by a hash of their ``doc_id``, so the sample is the same on every
    run. Rows with a null label or ``doc_id`` are left out.
    """
    rows = rows.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    kept = F.lit(0)
    for value, count in counts.items():
        kept = F.when(F.col(label) == F.lit(value), F.lit(int(min(1.0, per_label / count) * _PARTS))).otherwise(kept)
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS)) < kept)


def held_out(parts: int, remainder: int):
    """Whether a row's ``doc_id`` belongs to the held-out fold: crc32 of the id as text, modulo ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == remainder, F.lit(False))
