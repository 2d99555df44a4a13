"""Approximate neighbours: recall against a full search, exact scores, and the curve itself."""

import numpy as np
import pytest

from quadra.llm.curve_search import hilbert_keys, nearest


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Small shuffles would end up in one task, which hides rows that are sent to the wrong one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_a_hilbert_curve_visits_every_cell_in_single_steps():
    for axes, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * axes, indexing="ij"), axis=-1).reshape(-1, axes)
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def _recall(spark, vectors, k=10):
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = nearest(table, table.where("vec_id % 20 = 0"), k=k).collect()
    hits = 0
    for q in range(0, len(vectors), 20):
        scores = vectors @ vectors[q]
        own = sorted((r for r in rows if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, k + 1)) and q not in {r.vec_id for r in own}
        assert np.allclose([r.score for r in own], [scores[r.vec_id] for r in own])
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        best = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != q][:k]
        hits += len({r.vec_id for r in own} & set(best))
    return hits / k / len(range(0, len(vectors), 20))


def test_recall_on_clusters_and_on_noise(spark):
    rng = np.random.default_rng(3)
    clustered = rng.standard_normal((40, 12))[rng.integers(0, 40, 2000)] + 0.2 * rng.standard_normal((2000, 12))
    assert _recall(spark, clustered) >= 0.9
    assert _recall(spark, rng.standard_normal((2000, 24))) >= 0.9


def test_odd_rows(spark):
    rows = [(i, [1.0, float(i % 3)]) for i in range(60)]
    odd = [(100, None), (101, [0.0, 0.0]), (102, [float("nan"), 1.0]), (103, [None, 1.0]), (104, [float("inf"), 0.0]), (None, [1.0, 1.0]), rows[0]]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, curve int")
    found = nearest(table, table.where("vec_id in (0, 101)"), k=3).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 1.0)]
    assert nearest(table.limit(0), table.limit(0)).count() == 0
