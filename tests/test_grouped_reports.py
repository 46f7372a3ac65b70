"""Every grouped report against plain Python counts over the same fixtures."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import date, timedelta

import pytest

from fixturelens import jobs
from fixturelens.functions import bands
from support import scale_dir

SCALES = [s for s in ("sf0.001", "odd") if os.path.isdir(scale_dir(s))]


def known(value, when=lambda r: True):
    """100 x mean of the values that are known."""
    def measure(rows):
        found = [value(r) for r in rows if when(r) and value(r) is not None]
        return 100 * sum(found) / len(found) if found else None
    return measure


def avg(value):
    return lambda rows: None if (mean := known(value)(rows)) is None else mean / 100


def gap(stated, observed):
    return lambda rows: (None if None in (a := (avg(stated)(rows), known(observed)(rows))) else a[0] - a[1])


def share(holds):
    return lambda rows: 100 * sum(bool(holds(r)) for r in rows) / len(rows)


def total(value):
    return lambda rows: sum(found) if (found := [value(r) for r in rows if value(r) is not None]) else None


def number(holds):
    return lambda rows: sum(bool(holds(r)) for r in rows)


def plus(a, b, sign=1):
    return None if a is None or b is None else a + sign * b


def from_above(value, steps, other):
    return next((label for low, label in steps if value is not None and value >= low), other)


def gap_band(r, other=bands.GAP_OTHER):
    return next((label for high, label in bands.GAP_BANDS if abs(r.strength_difference) <= high), other)


def current(r):
    return r.settled and r.prediction_engine_version == "v3.0"


def dated(r):
    return current(r) and r.fixture_date is not None


def btts_scored(r):
    return current(r) and r.btts_confidence_source == "btts_confidence_v1"


def rated(r):
    return current(r) and r.rated


def gapped(r):
    return rated(r) and r.strength_difference is not None


def strength_scored(r):
    return rated(r) and r.team_strength_confidence_source == "team_strength_confidence_v1"


def picked(r):
    return current(r) and r.result_pick is not None


def pick_scored(r):
    return picked(r) and r.result_confidence_source == "result_confidence_v1"


def labelled(rows, label):
    return lambda r: rows(r) and r[label] is not None


def league(r):
    return r.league_name, r.country


def stated(r):
    return max(r.result_home, r.result_draw, r.result_away)


def app(r):
    return "IN APP" if r.in_app else "NOT IN APP"


CORRECT, ACTUAL, YES = (lambda r: r.btts_correct), (lambda r: r.btts_actual), (lambda r: r.btts_yes)
WON, FULFILLED, HIT = (lambda r: r.stronger_won), (lambda r: r.strength_fulfilled), (lambda r: r.result_correct)
WINS = [len, number(WON), share(WON)]
PICKS = [len, number(HIT), share(HIT)]
CALIBRATED = [avg(YES), known(ACTUAL), gap(YES, ACTUAL)]
ACCURACY = [known(CORRECT), known(FULFILLED), known(HIT)]
STRENGTH_LABEL, RESULT_LABEL = "team_strength_confidence_label", "result_confidence_label"

# Report: its fixtures, what it groups by, its measures in order, fewest fixtures of a group.
REPORTS = {
    "btts_accuracy_by_verdict": (current, lambda r: (r.btts_verdict,), [
        len, total(CORRECT), known(CORRECT), *CALIBRATED], 1),
    "btts_calibration_by_band": (current, lambda r: (from_above(
        r.btts_yes, bands.BTTS_PROBABILITY_BANDS, bands.BTTS_PROBABILITY_OTHER),), [
        len, *CALIBRATED, known(CORRECT)], 1),
    "btts_accuracy_by_league": (current, league, [len, known(CORRECT), *CALIBRATED], 5),
    "btts_daily_accuracy": (dated, lambda r: (r.fixture_date,), [len, total(CORRECT), known(CORRECT)], 1),
    "btts_accuracy_by_weekday": (dated, lambda r: (r.fixture_date.strftime("%A"),), [
        len, known(CORRECT), known(ACTUAL), avg(lambda r: plus(r.score_home, r.score_away))], 1),
    "btts_confidence_by_score_band": (labelled(btts_scored, "btts_confidence_score"), lambda r: (from_above(
        r.btts_confidence_score, bands.BTTS_SCORE_BANDS, bands.BTTS_SCORE_OTHER),), [
        len, total(CORRECT), share(CORRECT)], 1),
    "btts_confidence_by_league_label": (labelled(btts_scored, "btts_confidence_label"), lambda r: (
        r.btts_confidence_label, *league(r)), [len, share(CORRECT)], 3),
    "strength_win_rate_by_engine_in_app": (lambda r: rated(r) and r.in_app, lambda r: ("v3.0",), [
        *WINS, lambda rows: len({r.league_name for r in rows} - {None})], 1),
    "draw_rate_by_gap": (gapped, lambda r: (gap_band(r),), [
        len, number(lambda r: r.result == "DRAW"), share(lambda r: r.result == "DRAW")], 1),
    "league_strength_win_rates_in_app": (lambda r: rated(r) and r.in_app, league, WINS, 5),
    "results_by_competition_type": (labelled(current, "competition_type"), lambda r: (
        r.competition_type.strip().lower(),), [
        len, avg(lambda r: plus(r.score_home, r.score_away)), known(ACTUAL),
        *[share(lambda r, x=x: r.result == x) for x in ("HOME", "DRAW", "AWAY")]], 1),
    "league_result_pick_quality": (current, league, [
        len, number(lambda r: r.result_pick), share(lambda r: r.result_pick), known(HIT)], 5),
    "result_calibration_by_band": (picked, lambda r: (from_above(
        stated(r), bands.PICK_PROBABILITY_BANDS, bands.PICK_PROBABILITY_OTHER),), [
        len, avg(stated), share(HIT), gap(stated, HIT)], 1),
    "league_result_calibration": (picked, league, [len, avg(stated), share(HIT), gap(stated, HIT)], 5),
    "league_away_pick_accuracy": (lambda r: picked(r) and r.result_pick == "AWAY", league, [
        *PICKS, avg(lambda r: r.result_away)], 3),
    "engine_model_comparison": (lambda r: r.settled, lambda r: (
        r.prediction_engine_version, r.model_version or "(not recorded)"), [
        len, lambda rows: min((r.fixture_date for r in rows if r.fixture_date), default=None),
        lambda rows: max((r.fixture_date for r in rows if r.fixture_date), default=None),
        *ACCURACY, share(lambda r: r.result_correct is not None)], 1),
    "monthly_model_report": (dated, lambda r: (r.fixture_date.strftime("%Y-%m"),), [
        len, lambda rows: len({r.league_name for r in rows} - {None}), *ACCURACY,
        share(lambda r: r.result_correct is not None),
        known(CORRECT, lambda r: r.btts_confidence_label == "high"),
        known(WON, lambda r: r[STRENGTH_LABEL] == "high"),
        known(HIT, lambda r: r[RESULT_LABEL] == "high")], 1),
}
for suffix, scope in (("", lambda r: True), ("_in_app", lambda r: r.in_app)):
    def within(rows, scope=scope):
        return lambda r: rows(r) and scope(r)
    REPORTS |= {
        f"strength_win_rate_by_gap{suffix}": (within(gapped), lambda r: (gap_band(r),), [
            len, share(WON), avg(lambda r: None if (d := plus(r.score_home, r.score_away, -1)) is None
                                 else abs(d))], 1),
        f"strength_confidence_by_label{suffix}": (within(labelled(strength_scored, STRENGTH_LABEL)), lambda r: (
            r[STRENGTH_LABEL], r.team_strength_confidence_source), [
            *WINS, avg(lambda r: r.strength_difference if r.strength_difference is None
                       else abs(r.strength_difference)), avg(lambda r: r.team_strength_confidence_score)], 1),
        f"strength_confidence_by_label_and_gap{suffix}": (
            within(labelled(strength_scored, "strength_difference")), lambda r: (
                r[STRENGTH_LABEL], gap_band(r, bands.GAP_OTHER_SHORT)), [len, share(WON)], 1),
        f"result_confidence_by_label{suffix}": (within(labelled(pick_scored, RESULT_LABEL)), lambda r: (
            r[RESULT_LABEL], r.result_confidence_source), [
            *PICKS, avg(lambda r: r.result_confidence_score)], 1),
        f"result_confidence_by_label_and_pick{suffix}": (within(labelled(pick_scored, RESULT_LABEL)), lambda r: (
            r[RESULT_LABEL], r.result_pick), [len, share(HIT)], 1),
        f"result_confidence_by_score_band{suffix}": (
            within(labelled(pick_scored, "result_confidence_score")), lambda r: (from_above(
                r.result_confidence_score, bands.RESULT_SCORE_BANDS, bands.RESULT_SCORE_OTHER),), [
                len, share(HIT)], 1),
    }

CARD_HIT, SCORE = (lambda c: c["fulfilled"]), (lambda c: c["score"])
RATED_CARD = [known(CARD_HIT), avg(SCORE), gap(SCORE, CARD_HIT)]
CARD_REPORTS = {
    "high_confidence_by_engine_card": (lambda c: c["tier"] == "high", lambda c: (
        c["row"].prediction_engine_version, c["card"]), [len, *RATED_CARD], 1),
    "confidence_fulfilment_by_tier": (lambda c: c["tier"], lambda c: (c["tier"], c["card"]), [
        len, total(CARD_HIT), *RATED_CARD], 1),
    "league_card_tier_fulfilment": (lambda c: c["tier"], lambda c: (
        *league(c["row"]), c["card"], c["tier"]), [len, known(CARD_HIT)], 5),
    "daily_card_fulfilment": (lambda c: c["row"].fixture_date, lambda c: (
        c["row"].fixture_date, c["card"]), [known(CARD_HIT)], 1),
}


@pytest.fixture(scope="module", params=SCALES)
def fixtures(request, spark):
    root = scale_dir(request.param)
    rows = jobs.evaluation(spark, root).collect()
    cards = [{"row": r, "card": card, "tier": r[f"{name}_confidence_label"],
              "score": r[f"{name}_confidence_score"], "fulfilled": r[flag]}
             for r in rows if r.settled
             for card, name, flag in (("BTTS", "btts", "btts_correct"),
                                      ("Strength", "team_strength", "stronger_won"),
                                      ("Result", "result", "result_correct")) if r[flag] is not None]
    return root, rows, cards


@pytest.mark.parametrize("name", [*REPORTS, *CARD_REPORTS])
def test_report_equals_plain_counts(spark, fixtures, name):
    root, rows, cards = fixtures
    counted, key, measures, fewest = (REPORTS | CARD_REPORTS)[name]
    groups = defaultdict(list)
    for r in cards if name in CARD_REPORTS else rows:
        if counted(r):
            groups[key(r)].append(r)
    want = {k: [m(v) for m in measures] for k, v in groups.items() if len(v) >= fewest}
    got = getattr(jobs, name)(spark, root)
    size = len(got.columns) - len(measures)
    found = got.collect()
    result = {tuple(r[:size]): list(r[size:]) for r in found}
    if name == "results_by_competition_type":  # shown in the least spelling
        result = {(k[0].strip().lower(),): v for k, v in result.items()}
    assert len(found) == len(want) and set(result) == set(want)
    for k, values in want.items():
        for column, expected, value in zip(got.columns[size:], values, result[k]):
            if isinstance(expected, float):  # shown with one or two decimals
                assert value == pytest.approx(expected, abs=0.0501), (k, column)
            else:
                assert value == expected, (k, column)


def test_card_rows_and_their_rolling_means(spark, fixtures):
    root, _, cards = fixtures
    want = [(c["row"].fixture_id, c["card"], c["tier"], c["score"], c["fulfilled"],
             c["row"].prediction_engine_version, *league(c["row"]), c["row"].fixture_date) for c in cards]
    got = jobs.card_outcomes_long(spark, root).collect()
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in got)
    days = defaultdict(list)
    for c in cards:
        if c["row"].fixture_date:
            days[c["card"], c["row"].fixture_date].append(c["fulfilled"])
    daily = {k: 100 * sum(v) / len(v) for k, v in days.items()}
    rolling = jobs.card_rolling_7day(spark, root).collect()
    assert {(r.card, r.fixture_date) for r in rolling} == set(daily) and len(rolling) == len(daily)
    for r in rolling:
        week = [daily[k] for d in range(7) if (k := (r.card, r.fixture_date - timedelta(d))) in daily]
        assert r.daily_pct == pytest.approx(daily[r.card, r.fixture_date], abs=0.0501)
        assert r.rolling_7_day_avg == pytest.approx(sum(week) / len(week), abs=0.0501)


def test_spreads_and_recent_reliability(spark, fixtures):
    root, rows, _ = fixtures
    rates = [r.stronger_win_rate for r in jobs.league_strength_win_rates_in_app(spark, root).collect()]
    spread = jobs.league_strength_win_rate_spread(spark, root).collect()
    assert len(spread) == 1 and spread[0].leagues == len(rates)
    if rates:
        assert tuple(spread[0])[:2] == (min(rates), max(rates))
        assert spread[0].avg_across_leagues == pytest.approx(sum(rates) / len(rates), abs=0.0501)
    ratings = defaultdict(list)
    for r in rows:
        if r.prediction_engine_version == "v3.0":
            ratings[league(r)] += [v for v in (r.overall_home, r.overall_away) if v is not None]
    got = {tuple(r[:2]): r[2:] for r in jobs.league_rating_spread(spark, root).collect()}
    assert set(got) == {k for k, v in ratings.items() if v}
    for k, (n, low, high, width, mean) in got.items():
        v = ratings[k]
        assert (n, low, high, width) == (len(v), min(v), max(v), max(v) - min(v))
        assert mean == pytest.approx(sum(v) / n, abs=0.0501)
    last = sorted({r.fixture_date or date.min for r in rows if dated(r)})[-7:]
    groups = defaultdict(list)
    for r in rows:
        if dated(r) and r.fixture_date in last:
            groups[(*league(r), app(r))].append(r)
    got = {tuple(r[:3]): tuple(r[3:]) for r in jobs.league_recent_reliability(spark, root).collect()}
    want = {k: (len(v), *[m(v) for m in ACCURACY]) for k, v in groups.items() if len(v) >= 5}
    assert got == {k: pytest.approx(v, abs=0.0501) for k, v in want.items()}
