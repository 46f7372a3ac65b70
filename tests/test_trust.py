"""Skill, certainty and trust reports against plain Python over the same fixtures."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from fixturelens import jobs
from support import scale_dir

SCALES = [s for s in ("sf0.001", "odd") if os.path.isdir(scale_dir(s))]
RESULTS = ("HOME", "DRAW", "AWAY")


def settled_rows(spark, scale):
    return [r for r in jobs.evaluation(spark, scale_dir(scale)).collect() if r.settled]


@pytest.mark.parametrize("scale", SCALES)
def test_skill_equals_row_by_row_errors(spark, scale):
    counted = []  # card, league, month, whether each outcome came, stated chances or None
    for r in settled_rows(spark, scale):
        if r.fixture_date is None:
            continue
        league, month = (r.league_name, r.country), r.fixture_date.strftime("%Y-%m")
        current = r.prediction_engine_version == "v3.0"
        if r.btts_actual is not None:
            stated = [r.btts_yes / 100, 1 - r.btts_yes / 100] if current and r.btts_yes is not None else None
            counted.append(("BTTS", league, month, [r.btts_actual, 1 - r.btts_actual], stated))
        if r.result in RESULTS:
            stated = [r.result_home, r.result_draw, r.result_away]
            usable = current and None not in stated and sum(stated) > 0
            counted.append(("Result", league, month, [int(r.result == x) for x in RESULTS],
                            [p / sum(stated) for p in stated] if usable else None))
    by_league = defaultdict(list)
    for card, league, month, happened, _ in counted:
        by_league[card, league].append((month, happened))
    errors = defaultdict(list)
    for card, league, month, happened, stated in counted:
        earlier = [h for m, h in by_league[card, league] if m < month]
        if stated and earlier:
            usual = np.mean(earlier, axis=0)
            errors[month, card].append([sum((np.array(p) - happened) ** 2) for p in (stated, usual)])
    got = jobs.skill_over_league_base_rates(spark, scale_dir(scale)).collect()
    assert errors and [(r.month, r.card, r.fixtures) for r in got] == [
        (*key, len(errors[key])) for key in sorted(errors)]
    for r in got:
        model, base = np.mean(errors[r.month, r.card], axis=0)
        assert [r.model_error, r.base_error] == pytest.approx([model, base])
        assert r.skill_pct == (pytest.approx(100 * (1 - model / base), abs=1e-6) if base else None)


@pytest.mark.parametrize("scale", SCALES)
def test_trust_equals_search_of_past_predictions(spark, scale):
    root = scale_dir(scale)
    past = [r for r in jobs.card_outcomes_long(spark, root).collect()
            if r.prediction_engine_version == "v3.0"]
    bands = {(r.league_name, r.country, r.app_status): r.decision_band
             for r in jobs.league_decisions(spark, root).collect()}
    today = max(r[0] for r in jobs.snapshots(spark, root).select("tracking_date").collect() if r[0])
    want = []
    for r in jobs.evaluation(spark, root).collect():
        if (r.settled or r.prediction_engine_version != "v3.0" or r.fixture_id is None
                or r.fixture_date is None or r.fixture_date < today):
            continue
        higher = None
        if None not in (r.overall_home, r.overall_away) and r.overall_home != r.overall_away:
            higher = "HOME" if r.overall_home > r.overall_away else "AWAY"
        yes = None if r.btts_yes is None else "YES" if r.btts_yes >= 50 else "NO"
        for card, prediction, tier in (("BTTS", yes, r.btts_confidence_label),
                                       ("Strength", higher, r.team_strength_confidence_label),
                                       ("Result", r.result_pick, r.result_confidence_label)):
            if prediction is None:
                continue
            record = [p for p in past if (p.card, p.confidence_tier) == (card, tier)]
            own = [p for p in record if (p.league_name, p.country) == (r.league_name, r.country)]
            scope = "LEAGUE" if len(own) >= 5 else "ALL"
            hits = [p.fulfilled for p in (own if scope == "LEAGUE" else record)]
            rate = float((Decimal(100 * sum(hits)) / len(hits)).quantize(
                Decimal("0.1"), ROUND_HALF_UP)) if hits else None
            status = "IN APP" if r.in_app else "NOT IN APP"
            want.append((r.fixture_id, card, r.fixture_date, prediction, tier, scope, len(hits), rate,
                         bands.get((r.league_name, r.country, status))))
    got = jobs.upcoming_prediction_trust(spark, root).collect()
    assert want and sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_certainty_is_close_to_drawing_fixtures_one_by_one(spark):
    root = scale_dir("sf0.001")
    groups = defaultdict(list)
    for r in settled_rows(spark, "sf0.001"):
        if r.prediction_engine_version == "v3.0":
            groups[r.league_name, r.country, "IN APP" if r.in_app else "NOT IN APP"].append(
                [np.nan if v is None else v for v in (r.btts_correct, r.result_correct, r.strength_fulfilled)])
    groups = {k: np.array(v, float) for k, v in groups.items() if len(v) >= 5}
    chance, rounds, tally = np.random.default_rng(4), 1500, Counter()
    for _ in range(rounds):
        scores = {}
        for key, rows in groups.items():
            drawn = rows[chance.integers(len(rows), size=len(rows))]
            known = (~np.isnan(drawn)).sum(axis=0)
            if known.all():
                scores[key] = (100 * np.nansum(drawn, axis=0) / known).mean()
        ordered = np.sort([*scores.values()])
        for key, score in scores.items():
            percentile = np.searchsorted(ordered, score - 1e-9) / max(len(scores) - 1, 1)
            band = ("WATCH" if len(groups[key]) < 10 else "POOR" if score < 45
                    else "GOOD" if score >= 55 and percentile >= 0.67
                    else "POOR" if percentile < 0.2 else "WATCH")
            tally[key, band] += 100 / rounds
    got = jobs.league_decision_certainty(spark, root).collect()
    decided = {tuple(r[:3]): r.decision_band for r in jobs.league_decisions(spark, root).select(
        "league_name", "country", "app_status", "decision_band").collect()}
    assert {tuple(r[:3]): r.decision_band for r in got} == decided
    for r in got:
        for band, pct in zip(("GOOD", "WATCH", "POOR"), r[4:]):
            assert pct == pytest.approx(tally[tuple(r[:3]), band], abs=7)
        if len(groups[tuple(r[:3])]) < 10:
            assert r.good_pct == r.poor_pct == 0
    again = jobs.leagues.decision_certainty(jobs.evaluation(spark, root).repartition(5)).collect()
    assert again == got
