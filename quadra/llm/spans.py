"""Positions of pattern matches in text, from built-in column functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands around matches while a text is cut; where a text itself holds it, it is
# replaced by another control character first, which keeps all positions.
MARK, REPLACEMENT = "\u0001", "\u0002"
_BLOCK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, start: Column) -> Column:
    return F.aggregate(values, F.array(start), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))


def sums_before(values: Column) -> Column:
    """For each number of a non-empty array, the sum of those before it.

    Sums run within blocks and over blocks, so long arrays aren't copied once per element.
    """
    blocks = F.transform(F.sequence(F.lit(1), F.size(values), F.lit(_BLOCK)), lambda i: F.slice(values, i, F.lit(_BLOCK)))
    zero = F.lit(0).cast("long")

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, zero, lambda total, x: total + x))
        return let(_running(totals, zero), lambda bases: F.flatten(
            F.transform(blocks, lambda block, i: F.slice(_running(block, F.get(bases, i)), F.lit(1), F.size(block)))))

    return let(blocks, joined)


def cut_at_matches(text: Column, pattern: str) -> Column:
    """``text`` cut around the leftmost non-overlapping matches: odd places (from 0) hold the matches."""
    unmarked = F.translate(text, MARK, REPLACEMENT)
    return F.split(F.regexp_replace(unmarked, F.lit(pattern), F.lit(f"{MARK}$0{MARK}")), MARK)


def matches(text: Column, pattern: str) -> Column:
    """``array<struct<start, end, found, before>>`` of the matches of ``pattern``.

    Positions count code points from 0 and ``end`` is exclusive; ``before`` holds up
    to 40 characters in front of the match, back to the previous one.
    """

    def located(parts: Column) -> Column:
        def at(starts: Column) -> Column:
            def span(k: Column) -> Column:
                start, found, gap = F.get(starts, 2 * k - 1), F.get(parts, 2 * k - 1), F.get(parts, 2 * k - 2)
                return F.struct(start.alias("start"), (start + F.length(found)).alias("end"), found.alias("found"), F.substring(gap, -40, 40).alias("before"))

            return F.transform(F.sequence(F.lit(1), ((F.size(parts) - 1) / 2).cast("int")), span)

        return let(sums_before(F.transform(parts, lambda p: F.length(p).cast("long"))), at)

    none = F.array().cast("array<struct<start:bigint,end:bigint,found:string,before:string>>")
    return let(cut_at_matches(text, pattern), lambda parts: F.when(F.size(parts) > 1, located(parts)).otherwise(none))
