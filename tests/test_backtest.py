"""The valuation backtest against a valuation of every property from a list of all others."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from quadra.plans import valuation
from quadra.operators.backtest import backtest
from quadra.sources.tables import PROPERTIES, Tables
from tests.helpers import assert_same_rows, data_dir


def _rounded(x):
    return float(Decimal(repr(round(float(x), 10))).quantize(Decimal("0.01"), ROUND_HALF_UP))


def _by_hand(rows):
    rows = [r for r in rows if r.property_type is not None and r.price_per_m2 is not None and 10 <= r.price_per_m2 <= 20000]
    by_town, found = defaultdict(list), defaultdict(list)
    for r in rows:
        by_town[r.municipality_id, r.property_type].append(r)
    for r in rows:
        others = [o for o in by_town[r.municipality_id, r.property_type] if o is not r and not (r.source_url and o.source_url == r.source_url)]
        near = [o for o in others if r.neighborhood and o.neighborhood == r.neighborhood]
        sample = [o.price_per_m2 for o in (near if len(near) >= 3 else others)]
        q = [_rounded(x) for x in np.percentile(sample, [25, 50, 75])] if sample else None
        found[r.municipality_id, r.property_type, r.purpose].append((r.price_per_m2, q, bool(r.neighborhood) and len(near) < 3))
    out = []
    for key, subjects in found.items():
        valued = [s for s in subjects if s[1]]
        errors = [100 * abs(q[1] - p) / p for p, q, _ in valued]
        out.append((*key, len(subjects), len(valued), sum(f for _, _, f in valued), sum(q[0] <= p <= q[2] for p, q, _ in valued),
                    float(np.median(errors)) if errors else None))
    return pd.DataFrame(out, columns=["municipality_id", "property_type", "purpose", "subjects", "valued", "fallbacks", "within_band", "median_error_pct"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_valuing_each_property_from_all_others(spark, scale):
    got = valuation.backtest_valuations(spark, data_dir(scale)).toPandas()
    assert_same_rows(got, _by_hand(Tables(spark, data_dir(scale)).properties.collect()), rel=1e-7)


def test_urls_with_many_rows_and_equal_prices(spark):
    rng, rows = np.random.default_rng(5), []
    for i in range(300):
        url = ["u0", "u1", "", None, f"u{i}", f"u{i % 7}"][i % 6]
        rows.append((i, int(i % 2), ["A", "B", "", None][i % 4], float(rng.integers(20, 40)), url))
    properties = spark.createDataFrame([
        tuple({"id": i, "municipality_id": t, "property_type": "casa", "neighborhood": h, "price_per_m2": p, "source_url": u}.get(c) for c in PROPERTIES.fieldNames())
        for i, t, h, p, u in rows], PROPERTIES)
    assert_same_rows(backtest(properties).toPandas(), _by_hand(properties.collect()), rel=1e-7)
    assert backtest(properties.limit(0)).count() == 0
