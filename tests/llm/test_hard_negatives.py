"""Hard negatives against a full ranking of every pair."""

import numpy as np
import pytest

from quadra.llm.hard_negatives import leaf_order, mine, product_bounds
from quadra.llm.vectors import integer_products


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Small shuffles would end up in one task, which hides rows that are sent to the wrong one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _ranked_by_hand(ids, labels, x, anchors, positives=5, negatives=5):
    found = set()
    for a in anchors:
        scores = [sum(int(p) * int(q) for p, q in zip(row, x[a])) for row in x]
        order = sorted((i for i in range(len(ids)) if i != a), key=lambda i: (-scores[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fits = [n for n in order if labels[n] != labels[a] and 80 * scores[p] <= 100 * scores[n] <= 100 * scores[p]]
            found |= {(ids[a], ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(fits[:negatives], 1)}
    return found


def test_negatives_equal_a_full_ranking(spark):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.standard_normal((400, 6)), 1)
    vectors[150:260] = vectors[150]  # one vector fills a quarter of the table, under several labels
    vectors[300:310] *= 3000.0  # products beyond 53 bits after scaling
    labels = rng.integers(0, 4, 400)
    rows = [(i, int(y), v.tolist()) for i, (y, v) in enumerate(zip(labels, vectors))]
    odd = [(400, 1, None), (401, None, [1.0] * 6), (402, 2, [float("nan")] * 6), (403, 2, [None] * 6), (404, 3, [float("inf")] * 6), (None, 1, [1.0] * 6), rows[7]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<double>, tile string")
    got = mine(table, table.where("vec_id % 20 = 0"), tile_rows=40, tiles=6)
    expected = _ranked_by_hand(list(range(400)), labels, np.floor(256 * vectors), range(0, 400, 20))
    assert {tuple(r) for r in got.collect()} == expected and len(expected) > 100
    assert mine(table.limit(0), table.limit(0)).count() == 0


def test_boxes_bound_every_product_inside():
    rng = np.random.default_rng(2)
    x, q = rng.standard_normal((500, 5)), rng.standard_normal((20, 5))
    leaves = np.array_split(x[leaf_order(x, 50)], 10)
    least, most = product_bounds(q, np.array([leaf.min(axis=0) for leaf in leaves]), np.array([leaf.max(axis=0) for leaf in leaves]))
    for i, leaf in enumerate(leaves):
        assert (least[:, i] <= (q @ leaf.T).min(axis=1)).all() and ((q @ leaf.T).max(axis=1) <= most[:, i]).all()


def test_products_are_exact_at_every_size():
    a = np.array([[3.0, -2.0], [2.0**40, 2.0**20 + 1]])
    b = np.array([[1.0, 1.0], [2.0**21 + 1, 5.0], [2.0**70, 0.0]])
    exact = [[sum(int(p) * int(q) for p, q in zip(r, s)) for s in b] for r in a]
    assert integer_products(a, b).tolist() == [[min(v, 2**63 - 1) for v in row] for row in exact]
