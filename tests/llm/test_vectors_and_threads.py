"""Vector search and conversation threading against brute force; all messages are made up for the tests."""

import numpy as np

from quadra.llm.quotations import thread_conversations
from quadra.llm.vector_search import top_k


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = np.round(rng.standard_normal((300, 8)), 1)
    vectors[100:200] = vectors[100]  # a large group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (301, [float("nan")] * 8), (302, [None] * 8), (None, [1.0] * 8), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {(r.query_id, r.rank, r.vec_id, r.score) for r in top_k(table, table.where("vec_id % 20 = 0"), k=10, n_pivots=8, block_rows=40).collect()}
    scaled = np.floor(1024 * vectors).astype(np.int64)
    expected = set()
    for q in range(0, 300, 20):
        scores = scaled @ scaled[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:10]
        expected |= {(q, n, int(i), int(scores[i])) for n, i in enumerate(best, 1)}
    assert got == expected
    assert top_k(table.limit(0), table.limit(0)).count() == 0


def test_large_finite_components_take_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 5.0]), (2, [131072.0, 0.0]), (3, [1e300, 0.0]), (4, [-1e9, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k(table, table.where("vec_id = 0"), k=4).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(3, 2**63 - 1), (2, 131072 * 1024**2), (1, 2 * 1024**2), (4, -(10**9) * 1024**2)]


def test_replies_follow_what_they_quote(spark):
    messages = [
        (1, 0, "a", "Where is the key?"),
        (1, 1, "b", "On Monday, A wrote:\n> where is  the KEY?\nUnder the mat."),
        (1, 2, "c", "A new topic"),
        (1, 3, "a", "> > Where is the key?\n> Under the mat.\nThanks!"),
        (2, 0, "a", "> Under the mat.\nUnknown quotation"),
        (None, None, "a", "> x\nno place"), (3, 0, "a", None),
    ]
    rows = thread_conversations(spark.createDataFrame(messages, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.thread, r.turn, r.depth, r.reply_to, r.text) for r in rows if r.conv_id == 1] == [
        (0, 0, 0, None, "Where is the key?"), (0, 1, 1, 0, "Under the mat."), (0, 3, 2, 1, "Thanks!"), (2, 2, 0, None, "A new topic")]
    assert {(r.conv_id, r.text) for r in rows if r.conv_id != 1} == {(2, "Unknown quotation"), (None, "no place"), (3, None)}


def test_repeated_lines_and_wrapping_do_not_move_replies(spark):
    """Whole, re-wrapped, partial and nested quotations; all messages are made up for the test."""
    messages = [
        (1, 0, "Hi all\nWhere is the key?"), (1, 1, "Hi all\nI lost mine"), (1, 2, "> Hi all\n> Where is the key?\nHere"),
        (2, 0, "One long line about\nthe key. And more."), (2, 1, "Other"), (2, 2, "> One long\n> line about the key. And\n> more.\nYes"),
        (3, 0, "Hi all\nWhere is the key?\nThanks"), (3, 1, "Hi all\nNo idea\nThanks"), (3, 2, "> Hi all\n> Where is the key?\nHere"),
        (4, 0, "First question"), (4, 1, "An answer without quotation"), (4, 2, "> > First question\n> An answer without quotation\nThanks"),
    ]
    rows = thread_conversations(spark.createDataFrame([(c, t, "a", x) for c, t, x in messages], "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.turn): r.reply_to for r in rows if r.reply_to is not None} == {(1, 2): 0, (2, 2): 0, (3, 2): 0, (4, 1): 0, (4, 2): 1}


def test_messages_that_share_a_turn(spark):
    """Two messages at one place, one of them repeated; all are made up for the test."""
    messages = [(1, 0, "Where is the key?"), (1, 0, "Who has the map?"), (1, 1, "> Where is the key?\nUnder the mat."),
                (1, 1, "> Who has the map?\nNot me."), (1, 1, "> Who has the map?\nNot me."), (1, 2, "> > Who has the map?\n> Not me.\nA pity")]
    rows = thread_conversations(spark.createDataFrame([(c, t, "a", x) for c, t, x in messages], "conv_id long, turn long, role string, text string")).collect()
    assert [(r.turn, r.reply_to, r.depth) for r in rows] == [(0, None, 0)] * 2 + [(1, 0, 1)] * 3 + [(2, 1, 2)]
