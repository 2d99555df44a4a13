"""Neighborhood keys that look like misspellings of a more common key of their town.

Keys within a few edits of each other share most of their letter pairs. Each key is
therefore indexed by its rarest pairs only, as many as the allowed edits can destroy and
one more: two keys that are alike have one of these in common. Only keys that meet in
the index are compared letter by letter, so common words such as JARDIM bring nothing
together.
"""

from __future__ import annotations

import unicodedata
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from quadra.operators.geocode import neighborhood_key_map
from quadra.sources.files import shared_dir

MOST_EDITS = 2
# One edit is allowed for so many characters of the shorter key.
CHARACTERS_PER_EDIT = 6


@F.pandas_udf(StringType())
def without_accents(names: pd.Series) -> pd.Series:
    """Canonical decomposition without nonspacing marks: SÃO becomes SAO."""
    return names.map(lambda s: None if s is None else "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn"))


@F.pandas_udf(ArrayType(StringType()))
def letter_pairs(names: pd.Series) -> pd.Series:
    """Every pair of neighbouring characters, numbered where it repeats, so that pairs form a set."""
    def numbered(name: str) -> list[str]:
        seen = Counter()
        for pair in zip(name, name[1:]):
            seen[pair] += 1
        return [f"{a}{b}{n}" for (a, b), times in seen.items() for n in range(1, times + 1)]

    return names.map(numbered)


def _index(keys: DataFrame) -> DataFrame:
    """Each key long enough for an edit with its rarest letter pairs, rarity counted within its town."""
    place = ["municipality_id", "digits"]
    pairs = keys.filter(F.length("folded") >= CHARACTERS_PER_EDIT).select(*place, "neighborhood", "folded", "rank", F.explode(letter_pairs("folded")).alias("pair"))
    frequency = pairs.groupBy(*place, "pair").agg(F.count(F.lit(1)).alias("keys"))
    rarest = F.row_number().over(Window.partitionBy(*place, "neighborhood").orderBy("keys", "pair"))
    # An edit changes two pairs at most.
    edits = F.least(F.lit(MOST_EDITS), F.floor(F.length("folded") / CHARACTERS_PER_EDIT))
    return pairs.join(frequency, [*place, "pair"]).withColumn("_place", rarest).filter(F.col("_place") <= 2 * edits + 1).drop("_place", "keys")


def suggest_merges(listings: DataFrame, municipalities: DataFrame) -> DataFrame:
    """For each key that resembles a more common one of its town, the most common of these.

    Two keys are alike when they only differ in accents, or by one or two edits for at
    least six characters each, and hold the same digits in the same order. Among keys of
    equally many rows, the last in the alphabet leads.
    """
    keys = neighborhood_key_map(listings, municipalities).filter(F.col("neighborhood").isNotNull()).groupBy("municipality_id", "neighborhood").agg(F.sum("rows").alias("rows"))
    shared_dir(listings.sparkSession)
    keys = keys.select("municipality_id", "neighborhood", without_accents("neighborhood").alias("folded"), F.struct("rows", "neighborhood").alias("rank"))
    keys = keys.withColumn("digits", F.regexp_replace("folded", "[^0-9]", "")).checkpoint()

    index = _index(keys)
    leading = index.select("municipality_id", "digits", "pair", F.col("folded").alias("other"), F.col("rank").alias("leader"))
    met = index.join(leading, ["municipality_id", "digits", "pair"]).filter("leader > rank")
    near = met.withColumn("edits", F.levenshtein("folded", "other", MOST_EDITS))
    near = near.filter((F.col("edits") >= 0) & (CHARACTERS_PER_EDIT * F.col("edits") <= F.least(F.length("folded"), F.length("other"))))
    # Of the keys that differ in accents only, the leader suits all others, whatever their length.
    leaders = keys.groupBy("municipality_id", "folded").agg(F.max("rank").alias("leader"))
    accents = keys.join(leaders, ["municipality_id", "folded"]).filter("leader > rank").withColumn("edits", F.lit(0))

    alike = [d.select("municipality_id", "rank", "leader", "edits") for d in (near, accents)]
    best = alike[0].unionByName(alike[1]).groupBy("municipality_id", "rank").agg(F.max(F.struct("leader", "edits")).alias("best"))
    return best.select(
        "municipality_id", F.col("rank.neighborhood").alias("neighborhood"), F.col("best.leader.neighborhood").alias("suggested"), "best.edits",
        F.col("rank.rows").alias("key_rows"), F.col("best.leader.rows").alias("suggested_rows"))
