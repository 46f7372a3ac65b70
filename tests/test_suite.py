"""The report suite writes every report, with the report's own rows."""

from __future__ import annotations

import tempfile

from fixturelens import jobs
from support import scale_dir


def test_suite_writes_every_report_once(spark):
    root = scale_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="suite-", dir="/tmp")
    rows = {r["report"]: r for r in
            jobs.run_report_suite(spark, root, out, "2026-06-03", parallel_reports=4).collect()}
    assert set(rows) == set(jobs.REPORTS)
    for name in ("league_decisions", "btts_accuracy_by_engine", "daily_import_check"):
        assert rows[name]["rows"] == jobs.REPORTS[name](spark, root).count()
        assert rows[name]["path"] == f"{out}/run_date=2026-06-03/{name}"
