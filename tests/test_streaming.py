"""Incremental jobs: many batches, late rows, restarts and replays give the batch answer."""

import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from quadra.operators import pages as X
from quadra.plans import incremental
from quadra.sources import files
from quadra.sources.tables import Tables
from quadra.streaming import incremental as S
from quadra.streaming.merged import MergedTable
from tests.helpers import assert_same_rows, data_dir


def _write_batches(spark, df, folder, order_col, batches):
    """Split ``df`` into ``batches`` parquet files, highest ``order_col`` first (late rows last)."""
    ranked = df.withColumn("_b", F.ntile(batches).over(Window.orderBy(F.col(order_col).desc())))
    staging = tempfile.mkdtemp(prefix="staging-")
    for b in range(1, batches + 1):
        out = os.path.join(staging, str(b))
        ranked.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(out)
        part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        os.rename(os.path.join(out, part), os.path.join(folder, f"part-{b:03d}.parquet"))


def test_link_registration_batches_and_restart(spark):
    links = Tables(spark, data_dir("sf0.01")).link_log
    root = tempfile.mkdtemp(prefix="links-")
    src, table, ckpt = (os.path.join(root, d) for d in ("src", "table", "ckpt"))
    os.makedirs(src)
    _write_batches(spark, links, src, "seq", 6)
    parts = sorted(os.listdir(src))
    # First run sees half of the files, then the job restarts from its checkpoint.
    hold = os.path.join(root, "hold")
    os.makedirs(hold)
    for f in parts[3:]:
        os.rename(os.path.join(src, f), os.path.join(hold, f))
    S.register_links_incrementally(spark, src, table, ckpt, max_files_per_trigger=1).awaitTermination()
    for f in parts[3:]:
        os.rename(os.path.join(hold, f), os.path.join(src, f))
    S.register_links_incrementally(spark, src, table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = S.registered_links(spark, table).read().select("url", "first_seq", "source", "listing_ref", "status", "collected_on", "rows").toPandas()
    w = links.groupBy("url").agg(F.min(F.struct("seq", "source", "listing_ref", "status", "collected_on")).alias("f"),
                                 F.count(F.lit(1)).alias("rows"))
    expected = w.select("url", F.col("f.seq").alias("first_seq"), "f.source", "f.listing_ref", "f.status",
                        "f.collected_on", "rows").toPandas()
    assert_same_rows(got, expected)
    assert len(os.listdir(os.path.join(table, "changes", "after=-1"))) >= 6


def test_replayed_batch_is_harmless(spark):
    links = Tables(spark, data_dir("sf0.01")).link_log
    root = tempfile.mkdtemp(prefix="replay-")
    table = os.path.join(root, "table")
    changes = S.link_registration_changes(links)
    registered = S.registered_links(spark, table)
    registered.write(changes, 0)
    registered.write(changes, 0)
    assert registered.read().count() == links.select("url").distinct().count()


def test_batches_are_merged_into_one_version(spark):
    schema = spark.createDataFrame([], "url string, v int").schema
    folder = os.path.join(tempfile.mkdtemp(prefix="merged-"), "table")
    table = MergedTable(spark, folder, ["url"], schema, merge_after=3)
    assert table.read().count() == 0
    expected = {}
    for batch in range(8):
        rows = [("every", batch), (f"only {batch}", batch), (None, batch)]
        table.write(spark.createDataFrame(rows, schema), batch)
        table.write(spark.createDataFrame([("replayed", -1)] if batch in (2, 5) else rows, schema), batch)  # just merged, so ignored
        expected |= dict(rows)
        assert {r.url: r.v for r in table.read().collect()} == expected
    assert sorted(os.listdir(os.path.join(folder, "changes"))) == ["after=-1", "after=2", "after=5"]
    assert files.current_version(spark, folder).batch_id == 5


def test_page_extraction_matches_batch(spark):
    t = Tables(spark, data_dir("sf0.01"))
    pending = X.pending_urls(X.extraction_targets(t.listings, t.agencies), t.extraction_log)
    root = tempfile.mkdtemp(prefix="pages-")
    src, table, ckpt = (os.path.join(root, d) for d in ("src", "table", "ckpt"))
    os.makedirs(src)
    # Late pages (earlier fetched_at) arrive in later batches.
    _write_batches(spark, t.fetched_pages, src, "fetched_at", 5)
    S.extract_pages_incrementally(spark, src, table, ckpt, max_files_per_trigger=2).awaitTermination()
    got = S.extraction_table(spark, table, pending, X.done_rows(t.extraction_log)).toPandas()
    expected = X.extract_detail_coordinates(t.listings, t.agencies, t.fetched_pages, t.extraction_log).toPandas()
    assert_same_rows(got, expected)


def test_coordinate_upsert_matches_batch(spark):
    t = Tables(spark, data_dir("sf0.01"))
    root = tempfile.mkdtemp(prefix="upsert-")
    src, table, ckpt = (os.path.join(root, d) for d in ("src", "table", "ckpt"))
    os.makedirs(src)
    _write_batches(spark, t.extraction_log, src, "seq", 4)
    S.upsert_coordinates_incrementally(spark, src, table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = S.served_properties(spark, table, t.properties, t.municipalities).toPandas()
    from quadra.operators import updates as U

    expected = U.apply_coordinates(t.properties, t.extraction_log, t.municipalities).drop("_updated").toPandas()
    assert_same_rows(got, expected)


def test_page_extraction_survives_restart(spark):
    t = Tables(spark, data_dir("sf0.01"))
    pending = X.pending_urls(X.extraction_targets(t.listings, t.agencies), t.extraction_log)
    root = tempfile.mkdtemp(prefix="pages-restart-")
    src, hold, table, ckpt = (os.path.join(root, d) for d in ("src", "hold", "table", "ckpt"))
    os.makedirs(src)
    os.makedirs(hold)
    _write_batches(spark, t.fetched_pages, hold, "fetched_at", 4)
    parts = sorted(os.listdir(hold))
    for f in parts[:2]:
        os.rename(os.path.join(hold, f), os.path.join(src, f))
    S.extract_pages_incrementally(spark, src, table, ckpt, max_files_per_trigger=1).awaitTermination()
    # The job stops; later files arrive; a new run resumes from the checkpoint.
    for f in parts[2:]:
        os.rename(os.path.join(hold, f), os.path.join(src, f))
    S.extract_pages_incrementally(spark, src, table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = S.extraction_table(spark, table, pending, X.done_rows(t.extraction_log)).toPandas()
    expected = X.extract_detail_coordinates(t.listings, t.agencies, t.fetched_pages, t.extraction_log).toPandas()
    assert_same_rows(got, expected)


def test_listings_added_between_runs_find_earlier_pages(spark):
    folder, out = tempfile.mkdtemp(prefix="added-"), os.path.join(tempfile.mkdtemp(prefix="added-out-"), "out")
    for name in ("agencies", "fetched_pages", "extraction_log", "municipalities", "properties"):
        shutil.copy(os.path.join(data_dir("sf0.01"), f"{name}.parquet"), folder)
    t = Tables(spark, data_dir("sf0.01"))
    t.listings.filter("id % 2 = 0").write.parquet(os.path.join(folder, "listings.parquet"))
    first = incremental.incremental_page_extraction(spark, folder, out).count()
    t.listings.filter("id % 2 = 1").write.mode("append").parquet(os.path.join(folder, "listings.parquet"))
    spark.catalog.refreshByPath(os.path.join(folder, "listings.parquet"))
    got = incremental.incremental_page_extraction(spark, folder, out).toPandas()
    assert_same_rows(got, X.extract_detail_coordinates(t.listings, t.agencies, t.fetched_pages, t.extraction_log).toPandas())
    assert len(got) > first


def test_served_properties_are_published_per_batch(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="served-"), "out")
    got = incremental.incremental_coordinate_upsert(spark, data_dir("sf0.001"), out)
    served = spark.read.parquet(files.current_version(spark, os.path.join(out, "served")).path)
    assert_same_rows(served.toPandas(), got.toPandas())
