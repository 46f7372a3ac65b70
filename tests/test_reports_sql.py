"""Load checks against the independently written SQL that states its result (DuckDB)."""

from __future__ import annotations

import os

import pytest

from fixturelens import jobs
from fixturelens.plans import loads
from support import compare, duck_rows, scale_dir

PAIRS = [
    ("daily_import_check", loads.DAILY_IMPORT_CHECK_SQL),
    ("import_day_summary", loads.IMPORT_DAY_SUMMARY_SQL),
    ("import_batch_summary", loads.IMPORT_BATCH_SUMMARY_SQL),
    ("engine_model_seen", loads.ENGINE_MODEL_SEEN_SQL),
    ("engine_label_conformance", loads.ENGINE_LABEL_CONFORMANCE_SQL),
    ("legacy_confidence_conformance", loads.LEGACY_CONFIDENCE_CONFORMANCE_SQL),
]

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(scale_dir(s))]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_report_matches_its_sql(spark, scale, name, sql):
    root = scale_dir(scale)
    names, rows = duck_rows(root, sql)
    problems = compare(getattr(jobs, name)(spark, root), names, rows)
    assert not problems, problems
