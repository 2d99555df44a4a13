"""The collection cycle: from fetched pages and raw listings to published properties.

Stages hand their results to the next stage as table versions on shared
storage, so each stage reads a short lineage and a failed stage can be rerun
from the previous stage's output.
"""

from __future__ import annotations

import logging
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadra.operators import geocode as G
from quadra.operators import links as K
from quadra.operators import pages as X
from quadra.operators import quality as Q
from quadra.operators import updates as U
from quadra.sources import files
from quadra.sources.tables import EXTRACTIONS, GEOCODED, LINKS, LISTINGS, PROPERTIES, Tables

log = logging.getLogger(__name__)

STAGES = ["discover", "merge", "extract", "apply", "geocode", "sync_points", "sync_keys"]


class CollectionCycle:
    """Runs the cycle's stages in order over the tables of ``base_dir``.

    Each stage publishes a table version under ``out_dir`` and later stages read the
    current one, so stages can be run one at a time with the same ``out_dir``, and
    again. ``run`` stops at the first failed stage and still reports.
    """

    def __init__(self, spark: SparkSession, base_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.t = Tables(spark, base_dir)
        self.out_dir = out_dir or files.new_output_dir(spark, "collection_cycle")

    def _path(self, stage: str) -> str:
        return os.path.join(self.out_dir, stage)

    def _write(self, stage: str, df: DataFrame, schema: T.StructType) -> DataFrame:
        path = files.publish_version(df.select(*schema.fieldNames()), self._path(stage))
        return files.read_table_version(self.spark, path, schema)

    def _read(self, stage: str, schema: T.StructType) -> DataFrame:
        current = files.current_version(self.spark, self._path(stage))
        if current is None:
            raise LookupError(f"stage {stage!r} has not run in {self.out_dir}")
        return files.read_table_version(self.spark, current[0], schema)

    def discover(self) -> DataFrame:
        return self._write("discover", K.discover_listing_links(self.t.fetched_pages, self.t.agencies,
                                                                self.t.municipalities), LINKS)

    def merge(self) -> DataFrame:
        merged = K.merge_collections(self.t.extraction_log, self.t.link_log)
        path = files.publish_version(merged, self._path("merge"))
        return self.spark.read.parquet(path)

    def extract(self) -> DataFrame:
        return self._write("extract", X.extract_detail_coordinates(
            self.t.listings, self.t.agencies, self.t.fetched_pages, self.t.extraction_log), EXTRACTIONS)

    def apply(self) -> DataFrame:
        # The extraction file holds one row per URL, so any order column works.
        extractions = self._read("extract", EXTRACTIONS).withColumn("seq", F.lit(0).cast("long"))
        return self._write("apply", U.apply_coordinates(self.t.listings, extractions, self.t.municipalities), LISTINGS)

    def geocode(self) -> DataFrame:
        return self._write("geocode", G.geocode_listings(self._read("apply", LISTINGS), self.t.municipalities),
                           GEOCODED)

    def sync_points(self) -> DataFrame:
        return self._write("sync_points", U.sync_coordinates(self.t.properties, self._read("geocode", GEOCODED)),
                           PROPERTIES)

    def sync_keys(self) -> DataFrame:
        return self._write("sync_keys", U.sync_neighborhoods(self._read("sync_points", PROPERTIES),
                                                             self._read("geocode", GEOCODED)), PROPERTIES)

    def published(self) -> DataFrame:
        """The newest published properties: the last sync that ran, else the input."""
        synced = [files.current_version(self.spark, self._path(stage)) for stage in ("sync_keys", "sync_points")]
        newest = max((v for v in synced if v), key=lambda v: v[1], default=None)
        return files.read_table_version(self.spark, newest[0], PROPERTIES) if newest else self.t.properties

    def report(self) -> DataFrame:
        """Quality of the newest published properties; warns on outliers."""
        report = Q.data_quality_check(self.published())
        Q.warn_outliers(report)
        return report

    def run(self, stages: list[str] | None = None) -> list[dict]:
        """Run ``stages`` (all by default) in order; stop at the first failure."""
        results = []
        for stage in stages or STAGES:
            started = time.time()
            try:
                rows = getattr(self, stage)().count()
                results.append({"stage": stage, "status": "ok", "rows": rows, "seconds": time.time() - started})
            except Exception as exc:
                log.exception("stage %s failed", stage)
                results.append({"stage": stage, "status": f"failed: {type(exc).__name__}", "rows": None,
                                "seconds": time.time() - started})
                break
        return results


def refresh_published_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract, apply, geocode, sync points and keys, check quality, and return
    the updated published properties."""
    cycle = CollectionCycle(spark, base_dir)
    for stage in ("extract", "apply", "geocode", "sync_points", "sync_keys"):
        getattr(cycle, stage)()
    cycle.report()
    return cycle.published()


_REPORT_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("seconds", T.DoubleType()),
])


def run_collection_cycle(spark: SparkSession, base_dir: str, stage: str | None = None,
                         report_only: bool = False, out_dir: str | None = None) -> DataFrame:
    """Run the whole cycle, one chosen stage, or only the report.

    A single stage builds on the stages that ran before it with the same ``out_dir``.

    Returns one row per stage run, then a ``report`` row whose ``rows`` is the
    number of published properties checked; the quality figures are logged.
    """
    cycle = CollectionCycle(spark, base_dir, out_dir)
    if report_only:
        results = []
    elif stage:
        if stage not in STAGES:
            raise ValueError(f"unknown stage {stage!r}; expected one of {STAGES}")
        results = cycle.run([stage])
    else:
        results = cycle.run()
    report = cycle.report().first().asDict()
    log.info("collection cycle quality report: %s", report)
    results.append({"stage": "report", "status": "ok", "rows": int(report["total"]), "seconds": 0.0})
    return spark.createDataFrame([(r["stage"], r["status"], r["rows"], float(r["seconds"])) for r in results],
                                 _REPORT_SCHEMA)
