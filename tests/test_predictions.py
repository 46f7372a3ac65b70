"""Reports on all tracked predictions: values worked out by hand and by brute force."""

from __future__ import annotations
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from fixturelens.plans import predictions
from test_operators import frame, snapshot

MATCH_DAY = date(2026, 1, 10)


def tracked(id, day, btts_yes, model, **changes):
    """A prediction of fixture 1 on a day of January; HOME won 2-1 in the end."""
    return snapshot(**{
        "id": id, "fixture_id": 1, "fixture_date": MATCH_DAY, "tracking_date": date(2026, 1, day),
        "imported_at": datetime(2026, 1, day), "btts_yes": btts_yes, "model_version": model,
        "prediction_engine_version": "V3.0 ", "overall_home": 60, "overall_away": 50,
        "result_home": 40, "result_draw": 40, "result_away": 20, "score_home": None,
        "score_away": None, "result": None} | changes)


def history(spark):
    return frame(spark, [
        tracked(1, 8, 40, "1"), tracked(2, 9, 40, "1"),
        tracked(3, 9, 70, "2", result_home=50),  # loaded later for the same day
        tracked(4, 10, 30, None), tracked(5, 10, 45, "3", prediction_engine_version="v2.0"),
        tracked(6, 11, 99, "4", score_home=2, score_away=1, result=" home")])


def test_settlement_audit(spark):
    settled = {"score_home": 2, "score_away": 1, "result": "HOME"}
    games = {
        1: [settled, settled | {"result": " home "}],  # nothing wrong
        2: [settled | {"result": "AWAY"}, settled],
        3: [settled, {"result": " "}],
        4: [{}, {}],
        5: [{}, settled | {"score_away": 2}],
        6: [{"fixture_date": date(2026, 3, 1)}] * 2,  # still to be played
        None: [settled, {}]}
    rows = [tracked(10 * k + day, 11 + day, 50, "1", fixture_id=fixture, **changes)
            for k, (fixture, days) in enumerate(games.items()) for day, changes in enumerate(days)]
    got = {(r["fixture_id"], r["issue"], r["last_result"], r["last_tracking_date"])
           for r in predictions.settlement_audit(frame(spark, rows)).collect()}
    assert got == {(2, "changed", "HOME", date(2026, 1, 12)), (3, "reverted", "HOME", date(2026, 1, 12)),
                   (4, "overdue", None, date(2026, 1, 12)),
                   (5, "score_mismatch", "HOME", date(2026, 1, 12))}


@given(st.lists(st.tuples(st.integers(0, 9), st.integers(1, 9)), min_size=1, max_size=9))
def test_rising_means(groups):
    hits, counts = zip(*groups)

    def mean(i, j):
        return sum(hits[i:j + 1]) / sum(counts[i:j + 1])
    expected = [max(min(mean(i, j) for j in range(k, len(hits))) for i in range(k + 1))
                for k in range(len(hits))]
    assert predictions.rising_means(hits, counts) == pytest.approx(expected)
