"""An extraction run that is stopped midway and started again."""

import os

import pytest
from pyspark.sql import functions as F

from quadra.operators import pages as X
from quadra.plans import pages
from quadra.sources.tables import Tables
from tests.helpers import assert_same_rows, data_dir


def test_a_stopped_run_continues(spark, tmp_path):
    t, folder = Tables(spark, data_dir("sf0.01")), str(tmp_path / "progress")
    pending = X.pending_urls(X.extraction_targets(t.listings, t.agencies), t.extraction_log)
    ids = sorted(r.page_id for r in t.fetched_pages.join(pending, "url", "left_semi").select("page_id").collect())
    stop_at = ids[len(ids) // 2]

    def stopping(rows):  # fails at one page, as if the machine had gone down there
        stop = F.when(F.col("page_id") == stop_at, F.raise_error(F.lit("stopped here"))).otherwise(F.col("http_status"))
        return X.with_classification(rows).withColumn("http_status", stop.cast("int"))

    with pytest.raises(Exception, match="stopped here"):
        X.classify_and_save(pending, t.fetched_pages, folder, classify=stopping)
    before = {r.page_id for r in X.saved_pages(spark, folder).collect()}
    assert 0 < len(before) < len(ids)
    saved = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    assert max(spark.read.parquet(os.path.join(folder, f)).count() for f in saved) <= X.PAGES_PER_SAVE

    def unread(rows):  # pages that were saved must not be classified again
        again = F.when(F.col("page_id").isin(*before), F.raise_error(F.lit("read again"))).otherwise(F.col("http_status"))
        return X.with_classification(rows).withColumn("http_status", again.cast("int"))

    found = X.classify_and_save(pending, t.fetched_pages, folder, classify=unread)
    assert sorted(r.page_id for r in found.collect()) == ids
    assert_same_rows(X.url_outcomes(found).toPandas(), X.page_outcomes(t.fetched_pages.join(pending, "url", "left_semi")).toPandas())


def test_the_next_run_builds_on_the_last_file(spark, tmp_path):
    base, out = data_dir("sf0.01"), str(tmp_path / "extraction")
    first = pages.extract_detail_coordinates(spark, base, out).toPandas()
    again = pages.extract_detail_coordinates(spark, base, out).toPandas()
    assert_same_rows(again, first)
    runs = sorted(os.listdir(os.path.join(out, "progress")))
    retried = X.saved_pages(spark, os.path.join(out, "progress", runs[-1]))
    assert len(runs) == 2 and {r.status for r in retried.select("status").distinct().collect()} == {"erro"}
