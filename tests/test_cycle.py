"""The collection cycle: whole run, one stage, report only, and a failing stage."""

import os
import shutil
import tempfile

from quadra.plans import refresh
from tests.helpers import data_dir


def test_whole_cycle_and_modes(spark):
    base = data_dir("sf0.001")
    report = {r.stage: r for r in refresh.run_collection_cycle(spark, base).collect()}
    assert list(report) == refresh.STAGES + ["report"]
    assert all(r.status == "ok" for r in report.values())
    one = refresh.run_collection_cycle(spark, base, stage="discover").collect()
    assert [r.stage for r in one] == ["discover", "report"]
    only = refresh.run_collection_cycle(spark, base, report_only=True).collect()
    assert [(r.stage, r.rows) for r in only] == [("report", 500)]


def test_failed_stage_stops_and_still_reports(spark):
    # A folder missing the fetched pages: discovery fails, the report still runs.
    folder = tempfile.mkdtemp(prefix="cycle-")
    for name in ("municipalities", "agencies", "listings", "properties", "extraction_log", "link_log"):
        shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), folder)
    rows = refresh.run_collection_cycle(spark, folder).collect()
    assert [r.stage for r in rows] == ["discover", "report"]
    assert rows[0].status.startswith("failed") and rows[1].status == "ok"
