"""License notices in documents, found by MinHash over overlapping text windows.

Templates are classed by size and shingle length: five words, or all of a template that
has fewer. For templates of at most ``m`` shingles, a document is read in windows of
``2 m`` shingles that start every ``m``, so each notice lies whole within a window. A
notice that keeps the required share of its template then has a Jaccard similarity of at
least 0.19 with its window, and with 64 bands of one row the two share a band with a
probability above ``1 - 0.81 ** 64``, or 0.999998. Windows that share a band are verified
by exact shingle containment.

Only windows around a template's marker words are built. Markers are chosen so that too
few of the template's shingles avoid them: no text without a marker can hold the required
share, so nothing is lost.

Everything runs on built-in column functions.
"""

from __future__ import annotations

import functools
import operator
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadra.llm.license_texts import TEXTS
from quadra.llm.spans import let

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS = 64

# Short public license notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}
TEMPLATES = {k: [*([NOTICES[k]] if k in NOTICES else []), *TEXTS.get(k, [])] for k in sorted({*NOTICES, *TEXTS})}


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(found: Column, length: int = SHINGLE_WORDS) -> Column:
    """Distinct word shingles; fewer words than ``length`` are one, no words none."""
    several = F.transform(F.sequence(F.lit(1), F.greatest(F.size(found) - (length - 1), F.lit(1))), lambda i: F.array_join(F.slice(found, i, length), " "))
    return F.when(F.size(found) > 0, F.array_distinct(several)).otherwise(F.array().cast("array<string>"))


def band_keys(window: Column) -> Column:
    """The smallest hash of a window's shingles under each of the bands' hash functions."""
    return let(F.transform(window, lambda s: F.xxhash64(s)), lambda hashes: F.transform(
        F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.array_min(F.transform(hashes, lambda h: F.xxhash64(band, h)))))


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _runs(text: str) -> set[tuple[str, ...]]:
    found = _words(text)
    return {tuple(found[i : i + SHINGLE_WORDS]) for i in range(max(1, len(found) - SHINGLE_WORDS + 1))}


def markers(text: str, threshold: float = THRESHOLD) -> set[str]:
    """Words of which a text must hold one to contain ``threshold`` of the template's shingles."""
    runs = _runs(text)
    chosen: set[str] = set()
    for word in sorted({w for run in runs for w in run}, key=lambda w: (-len(w), w)):
        if sum(chosen.isdisjoint(run) for run in runs) < threshold * len(runs):
            break
        chosen.add(word)
    return chosen


def size_class(text: str) -> tuple[int, int]:
    """The words of a template's shingles, and the power of two that bounds their number."""
    found = len(_words(text))
    return min(SHINGLE_WORDS, found), 1 << (max(1, found - SHINGLE_WORDS + 1) - 1).bit_length()


def scan(documents: DataFrame, templates: Mapping[str, str | Sequence[str]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, license_id, containment``: the licenses whose notice or text a document holds.

    ``containment`` is the largest share of a template's distinct shingles found in one
    window. Where templates of two licenses resemble each other, as two versions of a
    license do, one is left out if the other is more complete and accounts for all that
    was found of it. Null, empty and wordless texts hold no license. Rows that repeat a
    ``doc_id`` count as one document. ``templates`` is a fixed list, of one or several texts
    for each license, that becomes part of the plan; templates without a word match nothing.
    """
    listed = [(k, t) for k, several in templates.items() for t in ([several] if isinstance(several, str) else several) if re.search(r"[^\W_]", t)]
    if not listed:
        return documents.select("doc_id", F.lit("").alias("license_id"), F.lit(0.0).alias("containment")).where("false")
    runs_of = [_runs(t) for _, t in listed]
    met = in_windows(documents, [t for _, t in listed], threshold)
    best = met.groupBy("doc_id", "template_id").agg(F.max("containment").alias("containment"))

    # For each template, those of other licenses that hold enough of it, and the share they hold.
    alike = {(i, j): share for i, a in enumerate(runs_of) for j, b in enumerate(runs_of)
             if listed[i][0] != listed[j][0] and (share := len(a & b) / len(a)) >= threshold}
    n = len(listed)
    shares = F.create_map(F.lit(-1), F.lit(-1.0), *(F.lit(x) for (i, j), share in alike.items() for x in (i * n + j, share)))
    facts = F.array(*(F.struct(F.lit(k).alias("license_id"), F.lit(len(r)).alias("size")) for (k, _), r in zip(listed, runs_of)))
    fact = F.get(facts, F.col("template_id"))
    together = best.groupBy("doc_id").agg(F.collect_list(F.struct("template_id", "containment", fact["license_id"].alias("license_id"),
                                                                  (F.col("containment") * fact["size"]).alias("held"))).alias("found"))  # at most one for each template

    def outdone(own: Column) -> Column:
        return F.exists("found", lambda o: (o["held"] > own["held"] + 0.5) & (F.coalesce(shares[own["template_id"] * n + o["template_id"]], F.lit(-1.0)) >= own["containment"] - 1e-9))

    kept = together.select("doc_id", F.inline(F.filter("found", lambda own: ~outdone(own))))
    return kept.groupBy("doc_id", "license_id").agg(F.max("containment").alias("containment"))


def in_windows(documents: DataFrame, templates: Sequence[str], threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, template_id, containment`` of every window that holds enough of a template.

    ``template_id`` is the template's place in ``templates``; each has at least one word.
    """
    marked_by: dict[tuple[int, int], set[str]] = {}
    for text in templates:
        marked_by.setdefault(size_class(text), set()).update(markers(text, threshold))
    every = sorted(set().union(*marked_by.values()))
    classes = sorted(marked_by)

    def fact(i: int, text: str) -> Column:
        return F.struct(F.lit(i).alias("template_id"), F.lit(classes.index(size_class(text))).alias("class"), F.lit(text).alias("notice"))

    known = documents.sparkSession.range(1).select(F.inline(F.array(*(fact(i, t) for i, t in enumerate(templates)))))
    known = known.select("template_id", "class", shingles(words(F.col("notice"))).alias("template"))
    known = known.select("template_id", "class", "template", F.posexplode(band_keys(F.col("template"))).alias("band", "key"))

    def windows(found: Column, places: Column, which: int) -> Column:
        """The windows of one class that hold one of its markers."""
        (length, size), own = classes[which], sorted(marked_by[classes[which]])
        span = 2 * size + length - 1  # words of a window

        def around(place: Column) -> Column:
            return F.sequence(F.greatest(F.lit(0), F.ceil((place["at"] - span + 1) / size).cast("int")), F.floor(place["at"] / size).cast("int"))

        numbers = F.array_distinct(F.flatten(F.transform(F.filter(places, lambda p: p["word"].isin(own)), around)))
        return F.transform(numbers, lambda k: F.struct(F.lit(which).alias("class"), shingles(F.slice(found, k * size + 1, span), length).alias("window")))

    def all_windows(found: Column) -> Column:
        places = F.filter(F.transform(found, lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda p: p["word"].isin(every))
        return let(places, lambda places: F.flatten(F.array(*(windows(found, places, c) for c in range(len(classes))))))

    marked = documents.where(let(F.lower("text"), lambda text: functools.reduce(operator.or_, (text.contains(w) for w in every))))
    cut = marked.select("doc_id", F.inline(let(words(F.col("text")), all_windows)))
    # Keys are computed before they are exploded, so that only windows that meet a template are copied.
    keyed = cut.select("doc_id", "class", "window", band_keys(F.col("window")).alias("keys"))
    met = keyed.select("doc_id", "class", "window", F.posexplode("keys").alias("band", "key")).join(known, ["class", "band", "key"])
    share = F.size(F.array_intersect("template", "window")) / F.size("template")
    return met.select("doc_id", "template_id", share.alias("containment")).where(F.col("containment") >= threshold)
