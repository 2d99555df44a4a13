"""Streaming jobs over tables stored as folders of part files, resumed runs, and cycle stages run one by one."""

import os
import shutil

import pytest

from quadra.plans import incremental, refresh
from quadra.sources import files
from tests.helpers import data_dir

JOBS = {
    "link_log": incremental.incremental_link_registration,
    "extraction_log": incremental.incremental_coordinate_upsert,
    "fetched_pages": incremental.incremental_page_extraction,
}


def _in_parts(spark, table, folder):
    """The tables of the smallest scale, with ``table`` as a folder of four part files."""
    for name in os.listdir(data_dir("sf0.001")):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(data_dir("sf0.001"), name), os.path.join(folder, name))
    spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet")).repartition(4).write.parquet(os.path.join(folder, f"{table}.parquet"))


@pytest.mark.parametrize("table", JOBS)
def test_single_files_and_folders_give_the_same_rows(spark, tmp_path, table):
    _in_parts(spark, table, tmp_path)
    single = sorted(map(str, JOBS[table](spark, data_dir("sf0.001")).collect()))
    assert single and sorted(map(str, JOBS[table](spark, str(tmp_path)).collect())) == single


def test_second_run_reads_only_new_files(spark, tmp_path):
    source, out = tmp_path / "tables", str(tmp_path / "out")
    source.mkdir()
    _in_parts(spark, "link_log", source)
    parts = sorted((source / "link_log.parquet").glob("part-*"))
    late = tmp_path / parts[-1].name
    shutil.move(parts[-1], late)
    first = incremental.incremental_link_registration(spark, str(source), out).agg({"rows": "sum"}).first()[0]
    shutil.move(late, parts[-1])
    total = incremental.incremental_link_registration(spark, str(source), out).agg({"rows": "sum"}).first()[0]
    assert 0 < first < total == spark.read.parquet(str(source / "link_log.parquet")).count()


def test_stages_one_by_one_equal_a_full_run(spark, tmp_path):
    base = data_dir("sf0.001")
    for stage in refresh.STAGES:
        rows = refresh.run_collection_cycle(spark, base, stage=stage, out_dir=str(tmp_path)).collect()
        assert [(r.stage, r.status) for r in rows] == [(stage, "ok"), ("report", "ok")]
    published = refresh.CollectionCycle(spark, base, str(tmp_path)).published()
    assert sorted(map(str, published.collect())) == sorted(map(str, refresh.refresh_published_listings(spark, base).collect()))


def test_publishing_again_keeps_the_old_version(spark, tmp_path):
    folder = str(tmp_path / "table")
    assert files.current_version(spark, folder) is None
    old = files.publish_version(spark.range(3), folder)
    new = files.publish_version(spark.range(5), folder)
    assert files.current_version(spark, folder)[0] == new
    assert (spark.read.parquet(old).count(), spark.read.parquet(new).count()) == (3, 5)
