"""Team form against searching all earlier matches of each team."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from fixturelens import jobs
from support import scale_dir

SCALES = [s for s in ("sf0.001", "odd") if os.path.isdir(scale_dir(s))]


@pytest.mark.parametrize("scale", SCALES)
def test_form_equals_search_of_earlier_matches(spark, scale):
    from fixturelens.functions.text import fold_key
    e = jobs.evaluation(spark, scale_dir(scale))
    rows = e.withColumns({"home": fold_key(e["home_team"]), "away": fold_key(e["away_team"])}).collect()
    rows = [r for r in rows if r.fixture_id is not None and r.fixture_date and r.home and r.away
            and r.home != r.away]
    played = {}
    for r in rows:
        if r.settled and r.score_home is not None and r.score_away is not None:
            for team, own, other in ((r.home, r.score_home, r.score_away),
                                     (r.away, r.score_away, r.score_home)):
                played.setdefault((r.league_key, r.country_key, team), []).append(
                    (r.fixture_date, r.fixture_id, own, other))
    want = []
    for r in rows:
        for side, team, form in (("HOME", r.home, r.form_home), ("AWAY", r.away, r.form_away)):
            last = sorted(m for m in played.get((r.league_key, r.country_key, team), [])
                          if m[0] < r.fixture_date)[-5:]
            points = sum(3 if own > other else own == other for _, _, own, other in last)
            want.append((r.fixture_id, side, len(last), points, sum(m[2] for m in last),
                         sum(m[3] for m in last),
                         (r.fixture_date - last[-1][0]).days if last else None, form))
    assert max(w[2] for w in want) == 5
    got = jobs.team_form_before_match(spark, scale_dir(scale)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


@pytest.mark.parametrize("scale", SCALES)
def test_ratings_are_where_no_change_improves_the_fit(spark, scale):
    from fixturelens.functions.text import fold_key
    e = jobs.evaluation(spark, scale_dir(scale))
    games, tracked = defaultdict(list), defaultdict(list)
    for r in e.withColumns({"home": fold_key(e["home_team"]), "away": fold_key(e["away_team"])}).collect():
        if (r.fixture_id is None or r.result not in ("HOME", "DRAW", "AWAY") or not r.home or not r.away
                or r.home == r.away):
            continue
        league = r.league_name, r.country
        games[league].append((r.home, r.away, {"HOME": 1, "DRAW": 0.5, "AWAY": 0}[r.result]))
        for team, rating in ((r.home, r.overall_home), (r.away, r.overall_away)):
            tracked[league, team].append(rating)
    got = jobs.results_based_ratings(spark, scale_dir(scale))
    got = {((r.league_name, r.country), r.team_key): r
           for r in got.withColumn("team_key", fold_key(got["team"])).collect()}
    assert set(got) == set(tracked)
    for (league, team), r in got.items():
        known = [v for v in tracked[league, team] if v is not None]
        assert r.matches == len(tracked[league, team])
        assert r.tracker_rating == (pytest.approx(sum(known) / len(known)) if known else None)
    for league, played in games.items():
        rating = {t: math.log(r.fitted_pct / (100 - r.fitted_pct)) for (l, t), r in got.items() if l == league}

        def missed(advantage):
            return [y - 1 / (1 + math.exp(-(advantage + rating[h] - rating[a]))) for h, a, y in played]
        low, high = -50.0, 50.0  # the home advantage equals what it leaves unexplained
        for _ in range(80):
            middle = (low + high) / 2
            low, high = (middle, high) if sum(missed(middle)) > middle else (low, middle)
        left = defaultdict(float)
        for (h, a, _), miss in zip(played, missed(low)):
            left[h] += miss
            left[a] -= miss
        assert rating == pytest.approx({t: left[t] for t in rating}, abs=1e-7)
