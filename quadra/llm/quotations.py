"""Conversations rebuilt from the quotations in their messages.

Messages quote what they answer, each level of quotation marked by one more ``>``.
Quoted passages are matched with the passages that earlier messages wrote themselves,
which shows what each message replies to; the quotations are then dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadra.llm.ragged import small_parts

_PREFIX = re.compile(r"(?:[ \t]?>)*")
_ATTRIBUTION = re.compile(r"On .+ wrote:\s*")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
_PIECE = "struct<passage:int,level:int,parent:int,whole:boolean,size:int,key:long>"
_PARSED = pa.struct([("own_text", pa.string()), ("pieces", pa.list_(pa.struct([
    ("passage", pa.int32()), ("level", pa.int32()), ("parent", pa.int32()), ("whole", pa.bool_()), ("size", pa.int32()), ("key", pa.int64())])))])


def _normal(text: str) -> str:
    return " ".join(text.lower().split())


def _pieces(runs: list[tuple[int, list[str]]]) -> Iterator[dict]:
    for i, (level, lines) in enumerate(runs):
        beside = [k for k in (i + 1, i - 1) if 0 <= k < len(runs) and runs[k][0] == level - 1]
        whole = _normal(" ".join(lines))
        for piece in {whole: None} | dict.fromkeys([*map(_normal, lines), *_SENTENCE_END.split(whole)]):
            yield {"passage": i, "level": level, "parent": beside[0] if beside else None, "whole": piece == whole,
                   "size": len(piece), "key": xxhash.xxh64_intdigest(piece) - 2**63}


def parse(text: str | None) -> dict:
    """A message's own text without quotations, and the hashed pieces of its passages.

    A passage is a run of lines of one level; level 0 is the message's own writing. Its
    pieces are the whole passage and, for partial quotations, its lines and sentences.
    Hashes ignore case, white space and line breaks, and blank lines don't end a passage.
    ``parent`` is the passage beside it, one level up, that answers it. A line that only
    introduces a quotation is dropped with it.
    """
    own, runs = [], []
    found = [(m.count(">"), line[len(m) :].strip()) for line in (text or "").split("\n") for m in (_PREFIX.match(line)[0],)]
    for (level, line), (following, _) in zip(found, [*found[1:], (0, "")]):
        if following > level and _ATTRIBUTION.fullmatch(line):
            continue
        if level == 0:
            own.append(line)
        if line:
            if not runs or runs[-1][0] != level:
                runs.append((level, []))
            runs[-1][1].append(line)
    return {"own_text": None if text is None else "\n".join(own).strip("\n"), "pieces": list(_pieces(runs))}


def _parsed(text: Column) -> Column:
    def parsed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in small_parts(batches):
            yield pa.array([parse(t.as_py()) for t in texts], _PARSED)

    parsed.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(parsed, f"struct<own_text:string,pieces:array<{_PIECE}>>")(text)


def _passage_sources(pieces: DataFrame) -> DataFrame:
    """``conv_id, turn, message, passage, level, parent, certain, source`` of quoted passages.

    A passage found whole comes from the latest earlier message that wrote it. Of any
    other, the source is the message that covers most of it, where a piece counts for
    the latest message that wrote it, and less the more messages did. ``certain`` tells
    that no other message wrote the passage, or a piece of it. Quoted and written pieces
    are ordered together, so no pair of equal pieces is ever formed.
    """
    earlier = Window.partitionBy("conv_id", "key").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    written = pieces.where("level = 0").select("conv_id", "turn", "key").distinct()
    both = pieces.where("level > 0").distinct().unionByName(written.withColumn("level", F.lit(0)), allowMissingColumns=True)
    own = F.when(F.col("level") == 0, F.col("turn"))
    met = both.withColumn("source", F.max(own).over(earlier)).withColumn("writers", F.count(own).over(earlier)).where("level > 0 and source is not null")
    place = ["conv_id", "turn", "message", "passage", "level", "parent"]
    covered = met.repartition("conv_id", "turn").groupBy(*place, "source").agg(
        F.max("whole").alias("whole"), F.sum(F.col("size") / F.col("writers")).alias("weight"),
        F.min(F.when(F.col("whole"), F.col("writers"))).alias("whole_writers"), F.min("writers").alias("writers"))
    best = covered.groupBy(*place).agg(F.max(F.struct("whole", "weight", "source", (F.coalesce("whole_writers", "writers") == 1).alias("certain"))).alias("best"))
    return best.select(*place, "best.certain", "best.source")


def reply_links(pieces: DataFrame) -> DataFrame:
    """``conv_id, turn, reply_to`` from ``pieces(conv_id, turn, message, passage, level, parent, whole, size, key)``.

    ``message`` tells messages of one turn apart; what any of them quotes counts for all.

    A message replies to the latest message it quotes at the first level, or at the next
    one with a known source; passages that only one message can have written go first.
    Deeper levels also show what the quoted messages replied to, which links those that
    quote nothing themselves.
    """
    sources = _passage_sources(pieces.withColumn("turn", F.col("turn").cast("long")))
    quoted = sources.groupBy("conv_id", "turn").agg(
        F.max(F.struct((-F.col("level")).alias("nearness"), "certain", "source"))["source"].alias("reply_to"),
        F.collect_set(F.when(F.col("certain"), F.struct("message", "passage", "parent", "source"))).alias("found"))
    by_passage = F.map_from_entries(F.transform("found", lambda p: F.struct(F.struct(p["message"], p["passage"]), p["source"])))
    answered = F.transform(F.filter("found", lambda p: p["parent"].isNotNull()), lambda p: F.struct(
        F.lit(False).alias("direct"), F.try_element_at("sources", F.struct(p["message"], p["parent"].alias("passage"))).alias("turn"), p["source"].alias("reply_to")))
    direct = F.array(F.struct(F.lit(True).alias("direct"), "turn", "reply_to"))
    links = quoted.withColumn("sources", by_passage).select("conv_id", F.inline(F.concat(direct, answered))).where("reply_to < turn")
    return links.groupBy("conv_id", "turn").agg(F.max(F.struct("direct", "reply_to"))["reply_to"].alias("reply_to"))


def _thread_starts(links: DataFrame, max_rounds: int = 40) -> DataFrame:
    """``conv_id, turn, reply_to, thread, depth``: each reply's first message and its distance.

    Every round doubles the steps already taken, so a chain of a million replies needs twenty.
    """
    chains = links.select("conv_id", "turn", "reply_to", F.col("reply_to").alias("thread"), F.lit(1).cast("long").alias("depth")).checkpoint()
    for _ in range(max_rounds):
        further = chains.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("next"), F.col("depth").alias("more"))
        joined = chains.join(further, ["conv_id", "thread"], "left")
        chains = joined.select("conv_id", "turn", "reply_to", F.coalesce("next", "thread").alias("thread"),
                               (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")).checkpoint()
        moved = chains.where("moved").limit(1).count()
        chains = chains.drop("moved")
        if not moved:
            return chains
    raise RuntimeError(f"chains of replies did not end within {max_rounds} rounds")


def thread_conversations(messages: DataFrame) -> DataFrame:
    """Messages without their quotations, each with what it replies to, in reply order.

    ``messages`` has columns ``conv_id, turn, role, text``. Returns ``conv_id, thread,
    turn, depth, reply_to, role, text``, sorted by the first three: ``thread`` is the
    first message of a chain of replies, and every reply comes after what it answers.
    A message that quotes nothing known starts a thread of its own at depth 0. Rows
    stay as they are when repeated; those without ``conv_id`` or ``turn`` link to nothing.
    A null text stays null.
    """
    parsed = messages.select("conv_id", "turn", "role", _parsed(F.col("text")).alias("parsed")).checkpoint()
    known = parsed.where("conv_id is not null and turn is not null")
    links = reply_links(known.select("conv_id", "turn", F.xxhash64("parsed").alias("message"), F.inline("parsed.pieces")))
    linked = parsed.join(_thread_starts(links), ["conv_id", "turn"], "left")
    return linked.select(
        "conv_id", F.coalesce("thread", F.col("turn").cast("long")).alias("thread"), "turn",
        F.coalesce("depth", F.lit(0).cast("long")).alias("depth"), "reply_to", "role", F.col("parsed.own_text").alias("text"),
    ).repartitionByRange("conv_id", "thread", "turn").sortWithinPartitions("conv_id", "thread", "turn")
