"""Invariants that hold for any tracker history (checked on sf0.01 and odd).

They tie reports to each other and to the raw tables, independently of the
per-report SQL: one evaluation row per fixture, shares that add up, bounded
coverage and percentiles, all-leagues rows at least as large as in-app rows,
and the unique-snapshot count law.
"""

from __future__ import annotations

import math
import os

import pytest

from fixturelens import jobs
from fixturelens.sources.tables import read_snapshots
from support import scale_dir

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(scale_dir(s))]


@pytest.fixture(scope="module", params=SCALES)
def root(request):
    return scale_dir(request.param)


def test_one_evaluation_row_per_fixture(spark, root):
    e = jobs.evaluation_latest(spark, root)
    fixtures = read_snapshots(spark, root).select("fixture_id").distinct().count()
    assert e.count() == fixtures
    assert e.filter("evaluation_snapshot_rank <> 1").count() == 0


def test_unique_snapshot_count_law(spark, root):
    raw = read_snapshots(spark, root)
    pairs = (raw.filter("fixture_id IS NOT NULL AND tracking_date IS NOT NULL")
             .select("fixture_id", "tracking_date").distinct().count())
    null_part = raw.filter("fixture_id IS NULL OR tracking_date IS NULL").count()
    assert jobs.unique_snapshots(spark, root).count() == pairs + null_part


def test_shares_add_up(spark, root):
    for name, share in (("result_distribution", "share_pct"),
                        ("card_fulfilment_combinations", "pct_of_fixtures")):
        df = getattr(jobs, name)(spark, root)
        total = sum(r[share] for r in df.collect())
        assert math.isclose(total, 100.0, abs_tol=0.1 * df.count()), (name, total)


def test_combinations_partition_the_settled_current_fixtures(spark, root):
    combos = jobs.card_fulfilment_combinations(spark, root).collect()
    settled = jobs.evaluation(spark, root).filter(
        "settled AND prediction_engine_version = 'v3.0'").count()
    assert sum(r["fixtures"] for r in combos) == settled
    assert len({r["fulfilment_combination"] for r in combos}) == len(combos) <= 8


def test_coverage_and_percentiles_are_bounded(spark, root):
    checks = [("result_pick_coverage", ["coverage_pct"]),
              ("league_result_pick_quality", ["coverage_pct"]),
              ("league_decisions", ["population_percentile_pct"]),
              ("league_card_percentiles", ["card_percentile"]),
              ("league_decisions_by_month", ["population_percentile_pct"])]
    for name, columns in checks:
        for row in getattr(jobs, name)(spark, root).collect():
            for column in columns:
                assert row[column] is None or 0 <= row[column] <= 100, (name, row)


def test_all_leagues_cover_in_app_leagues(spark, root):
    for name in ("strength_win_rate_by_scope", "draw_rate_by_scope",
                 "home_stronger_outcomes_by_scope", "strength_metrics_by_scope"):
        df = getattr(jobs, name)(spark, root)
        keys = [c for c in ("metric",) if c in df.columns]
        by_scope = {}
        for row in df.collect():
            by_scope.setdefault(tuple(row[k] for k in keys), {})[row["scope"]] = row["fixtures"]
        for scopes in by_scope.values():
            assert scopes["ALL LEAGUES"] >= scopes["IN-APP LEAGUES"], (name, scopes)


def test_gap_outcomes_add_up_to_the_gap_bands(spark, root):
    outcomes = jobs.strength_outcome_gap_summary(spark, root).collect()
    bands = jobs.strength_win_rate_by_gap(spark, root).collect()
    e = jobs.evaluation(spark, root)
    odd_results = e.filter("settled AND result NOT IN ('HOME', 'DRAW', 'AWAY')").count()
    if odd_results == 0:
        assert sum(r["fixtures"] for r in outcomes) == sum(r["fixtures"] for r in bands)
