"""Physical plan shape: what keeps the jobs cheap on a large history.

* the latest-snapshot ranking is limited per group on both sides of its
  shuffle (WindowGroupLimit), so hot fixtures never reach one task whole;
* no report evaluates Python code per row;
* fan-out reports (scopes x metrics, cards) scan the evaluation set once;
* current-engine reports push their filters into the Parquet scan and read
  only the columns they use.
"""

from __future__ import annotations

import pytest

from fixturelens import jobs
from support import scale_dir

ROOT = scale_dir("sf0.001")


def executed_plan(df) -> str:
    """The final adaptive plan (the query runs once to settle it)."""
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(jobs.REPORTS))
def test_no_python_evaluation_in_reports(spark, name):
    plan = executed_plan(jobs.REPORTS[name](spark, ROOT))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["strength_metrics_by_scope", "strength_win_rate_by_scope",
                                  "home_stronger_outcomes_by_scope", "card_outcomes_long",
                                  "confidence_fulfilment_by_tier",
                                  "confidence_tier_separation"])
def test_fan_out_reports_scan_once(spark, name):
    plan = executed_plan(jobs.REPORTS[name](spark, ROOT))
    assert plan.count("FileScan parquet") == 1, plan


def test_current_engine_report_pushes_filters_and_prunes_columns(spark):
    df = jobs.btts_accuracy_by_verdict(spark, ROOT)
    text = spark.sparkContext._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
    assert "EqualTo(prediction_engine_version,v3.0)" in pushed
    assert "EqualTo(settled,true)" in pushed
    read_schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert read_schema.count(":") <= 8, read_schema


@pytest.mark.parametrize("name,status", [("import_export_files", "accepted"),
                                         ("export_line_quarantine", "rejected")])
def test_import_reads_only_its_status_folder(spark, name, status):
    df = getattr(jobs, name)(spark, ROOT)
    text = spark.sparkContext._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")
    filters = next(line for line in text.splitlines() if line.startswith("PartitionFilters"))
    assert "(status#" in filters and f"= {status})" in filters, filters
