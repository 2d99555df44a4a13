"""Monthly price trend against a pandas recomputation from the cleaned keys."""

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from quadra.operators import geocode as G
from quadra.plans.history import neighborhood_price_trend
from quadra.sources.tables import Tables
from tests.helpers import assert_same_rows, data_dir


def _cents(value):
    if pd.isna(value):
        return None
    return float(Decimal(value).quantize(Decimal("1e-10"), ROUND_HALF_UP).quantize(Decimal("0.01"), ROUND_HALF_UP))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_price_trend(spark, scale):
    t = Tables(spark, data_dir(scale))
    rows = G.add_neighborhood_key(t.listings, t.municipalities).select(
        "municipality_id", "neighborhood", "purpose", "collected_at", "price_per_m2").toPandas()
    rows["purpose"] = rows.purpose.map({"venda": "venda", "venda-e-locacao": "venda", "locacao": "locacao"})
    rows = rows.dropna(subset=["neighborhood", "purpose", "collected_at"])
    expected = []
    for town, group in rows.groupby(["municipality_id", "neighborhood", "purpose"]):
        before = None
        for month, own in group.groupby(group.collected_at.dt.to_period("M")):
            sane = own.price_per_m2[own.price_per_m2.between(10, 20000)]
            median = _cents(sane.median())
            change = None if median is None or before is None else 100 * (median - before) / before
            expected.append((*town, month.start_time, len(own), len(sane), median, _cents(sane.mean()), len(sane) < 3, change))
            before = before if median is None else median
    columns = ["municipality_id", "neighborhood", "purpose", "month", "total", "n_com_m2", "median_pm2", "mean_pm2", "small_sample", "change_pct"]
    got = neighborhood_price_trend(spark, data_dir(scale))
    assert got.columns == columns
    assert_same_rows(got.toPandas(), pd.DataFrame(expected, columns=columns))
