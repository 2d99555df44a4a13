"""Histogram order statistics against numpy on invented values with ties and NULL keys."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadra.operators.quantiles import exact_quantiles, leave_one_out_medians, order_statistics


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(7)
    rows = []
    for g in ["a", "b", None, "c"]:
        n = {"a": 1, "b": 2, None: 57, "c": 400}[g]
        for i in range(n):
            # Heavy ties and values on both sides of bucket edges.
            rows.append((g, i, round(rng.choice([0.5, 1.0, 1.00005, 2.5, 3.0]) + rng.randint(0, 30) * 0.00013, 7)))
    rows.append(("c", 10_000, None))
    return spark.createDataFrame(rows, "g string, id long, v double"), rows


@pytest.mark.parametrize("bucket", [None, 0.0001, 1.0])
def test_quantiles_match_numpy(values, bucket):
    df, rows = values
    qs = [0.25, 0.5, 0.75]
    got = {r.g: r for r in exact_quantiles(df, ["g"], {"x": F.col("v")}, qs, bucket_width=bucket).collect()}
    for g in {r[0] for r in rows}:
        vs = [r[2] for r in rows if r[0] == g and r[2] is not None]
        assert got[g].n_x == len(vs)
        for i, q in enumerate(qs):
            assert got[g][f"x_{i}"] == pytest.approx(float(np.quantile(vs, q)), abs=1e-12)


@pytest.mark.parametrize("bucket", [None, 0.0001])
def test_leave_one_out_matches_bruteforce(values, bucket):
    df, rows = values
    per_value, per_group = order_statistics(df, ["g"], "v", bucket)
    from quadra.operators.quantiles import leave_one_out

    got = {(r.g, r.v): r.out for r in leave_one_out(per_value, per_group, ["g"], "v", "out").collect()}
    for (g, v), out in got.items():
        vs = [r[2] for r in rows if r[0] == g and r[2] is not None]
        vs.remove(v)
        assert out == (pytest.approx(statistics.median(vs), abs=1e-12) if vs else None)
    assert leave_one_out_medians(df, ["g"], "v", "out").count() == len(got)
