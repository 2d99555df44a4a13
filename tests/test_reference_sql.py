"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from quadra.plans import geocode, history, incremental, links, market, pages, quality, reference_sql, reference_sql_names
from quadra.plans import refresh, updates, valuation
from tests.helpers import assert_same_rows, data_dir, duckdb_result

JOBS = {}
for module in (market, valuation, geocode, history, pages, links, updates, quality, incremental, refresh):
    for name in dir(module):
        JOBS.setdefault(name, getattr(module, name))

# Nested arrays are compared as tuples; timestamps as naive datetimes.
NAMES = reference_sql_names()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, scale):
    base = data_dir(scale)
    got = JOBS[name](spark, base).toPandas()
    expected = duckdb_result(reference_sql(name), base)
    assert_same_rows(got, expected)
