"""What teams had achieved before a match, and how strong their results show them to be.

A team is a name within its league group; names compare without case, accents
and surrounding blanks.  Each team's matches form one sorted timeline, so the
results before a match are found by looking back along it, not by joining
matches with each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturelens.functions.measures import row_count
from fixturelens.functions.text import fold_key, non_blank
from fixturelens.plans.common import LEAGUE
from fixturelens.schema import AWAY, DRAW, HOME

RECENT_MATCHES = 5
TEAM = ["league_key", "country_key", "team"]


def team_sides(e: DataFrame) -> DataFrame:
    """Two rows per fixture with an id, a date and two different teams, one for each side."""
    home, away = fold_key(F.col("home_team")), fold_key(F.col("away_team"))
    side = lambda name, team, own, other: F.struct(
        F.lit(name).alias("side"), team.alias("team"), F.col(f"form_{own}").alias("form_rating"),
        F.col(f"score_{own}").alias("goals_for"), F.col(f"score_{other}").alias("goals_against"))
    return (e.where(F.col("fixture_id").isNotNull() & F.col("fixture_date").isNotNull()
                    & non_blank(F.col("home_team")) & non_blank(F.col("away_team")) & (home != away))
            .select("fixture_id", "fixture_date", "league_key", "country_key", "settled", F.inline(
                F.array(side("HOME", home, "home", "away"), side("AWAY", away, "away", "home")))))


def form_before_match(e: DataFrame, matches: int = RECENT_MATCHES) -> DataFrame:
    """Both teams' last results before each fixture, beside the tracker's form rating.

    Only settled matches with both scores and an earlier date count; of matches on
    one date the larger fixture_id is the later one.
    """
    known = F.col("settled") & F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull()
    # A match stands in the timeline once to look back and once, after all others
    # of its date have looked back, as a result.
    timeline = team_sides(e).withColumn("played", F.explode(
        F.when(known, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
    points = (F.when(F.col("goals_for") > F.col("goals_against"), 3)
              .when(F.col("goals_for") == F.col("goals_against"), 1).otherwise(0))
    latest = Window.partitionBy(*TEAM, "played").orderBy("fixture_date", "fixture_id").rowsBetween(
        1 - matches, 0)
    results = F.struct(
        F.count("*").over(latest).alias("matches"), F.sum(points).over(latest).alias("points"),
        F.sum("goals_for").over(latest).alias("goals_for"),
        F.sum("goals_against").over(latest).alias("goals_against"), F.col("fixture_date").alias("day"))
    earlier = Window.partitionBy(*TEAM).orderBy("fixture_date", "played", "fixture_id").rowsBetween(
        Window.unboundedPreceding, -1)
    found = (timeline.repartition(*TEAM).withColumn("results", F.when(F.col("played"), results))
             .withColumn("before", F.last("results", ignorenulls=True).over(earlier))
             .where(~F.col("played")))
    number = lambda name: F.coalesce(F.col(f"before.{name}"), F.lit(0)).cast("int")
    return found.select(
        "fixture_id", "side", number("matches").alias("recent_matches"),
        number("points").alias("recent_points"), number("goals_for").alias("goals_for"),
        number("goals_against").alias("goals_against"),
        F.datediff("fixture_date", "before.day").alias("days_since_last"), "form_rating")


def fitted_ratings(home: np.ndarray, away: np.ndarray, n: np.ndarray, share: np.ndarray,
                   teams: int) -> np.ndarray:
    """Home advantage, then each team's rating, that best explain the results.

    Pair k played ``n[k]`` times and its home side took ``share[k]`` of them (a
    draw is half).  The chance of a home win is logistic in the home advantage and
    the difference of ratings, all drawn towards 0 by half their squares.  Newton
    steps, each solved by conjugate gradients, so no table of all teams by all
    teams is made.
    """
    def edge(x: np.ndarray) -> np.ndarray:
        return x[0] + x[1:][home] - x[1:][away]

    def back(v: np.ndarray) -> np.ndarray:
        return np.append(v.sum(), np.bincount(home, v, teams) - np.bincount(away, v, teams))

    def cost(x: np.ndarray) -> float:
        z = edge(x)
        return x @ x / 2 + (n * np.logaddexp(0, z) - share * z).sum()

    x = np.zeros(teams + 1)
    for _ in range(100):
        chance = 1 / (1 + np.exp(-edge(x)))
        slope = x + back(n * chance - share)
        if np.abs(slope).max() < 1e-10:
            break
        weight = n * chance * (1 - chance)
        step, rest = np.zeros_like(x), -slope
        way, size = rest, rest @ rest
        for _ in range(10 * len(x)):
            if size < 1e-26:
                break
            bent = way + back(weight * edge(way))
            step, rest = step + size / (way @ bent) * way, rest - size / (way @ bent) * bent
            way, size = rest + rest @ rest / size * way, rest @ rest
        length = 1.0
        while cost(x + length * step) > cost(x) + 1e-12 * abs(cost(x)) and length > 1e-6:
            length /= 2
        x = x + length * step
    return x


def _fit_league(pairs: pd.DataFrame) -> pd.DataFrame:
    pairs = pairs.sort_values(["home", "away"])
    names, which = np.unique(np.concatenate([pairs["home"], pairs["away"]]).astype(str), return_inverse=True)
    home, away = which[:len(pairs)], which[len(pairs):]
    n = pairs["n"].to_numpy(float)
    ratings = fitted_ratings(home, away, n, pairs["share"].to_numpy(float), len(names))[1:]

    def both(column: str) -> np.ndarray:
        return (np.bincount(home, pairs[f"home_{column}"], len(names))
                + np.bincount(away, pairs[f"away_{column}"], len(names)))
    rated = both("rated")
    return pd.DataFrame({
        "league_name": pairs["league_name"].iloc[0], "country": pairs["country"].iloc[0], "team_key": names,
        "matches": np.bincount(which, np.append(n, n)).astype(int),
        "fitted_pct": 100 / (1 + np.exp(-ratings)), "rating_sum": both("ratings"), "rated": rated})


def results_based_ratings(e: DataFrame) -> DataFrame:
    """Each team's strength by its results alone, beside the tracker's mean rating of it.

    Every league is fitted by itself, from one row for each pair of teams that
    met, however many fixtures they played.  ``fitted_pct`` is the chance to beat
    an average team on neutral ground.  Teams compare like leagues do, ignoring
    case, accents and blanks around, and show their least spelling.
    """
    spellings = e.select(*LEAGUE, F.explode(F.array("home_team", "away_team")).alias("team")).groupBy(
        *LEAGUE, fold_key(F.col("team")).alias("team_key")).agg(F.min("team").alias("team"))
    share = F.when(F.col("result") == HOME, 1.0).when(F.col("result") == DRAW, 0.5).otherwise(0.0)
    sides = {f"{side}_{name}": F.coalesce(total(f"overall_{side}"), F.lit(0)).cast("double")
             for side in ("home", "away") for name, total in (("ratings", F.sum), ("rated", F.count))}
    pairs = (e.filter(F.col("fixture_id").isNotNull() & F.col("result").isin(HOME, DRAW, AWAY)
                      & non_blank(F.col("home_team")) & non_blank(F.col("away_team")))
             .withColumns({"home": fold_key(F.col("home_team")), "away": fold_key(F.col("away_team"))})
             .filter("home != away")
             .groupBy(*LEAGUE, "home", "away")
             .agg(row_count().alias("n"), F.sum(share).alias("share"),
                  *[total.alias(name) for name, total in sides.items()]))
    fitted = pairs.groupBy(*LEAGUE).applyInPandas(
        _fit_league, "league_name string, country string, team_key string, matches long, "
                     "fitted_pct double, rating_sum double, rated double")
    same = [fitted[c].eqNullSafe(spellings[c]) for c in [*LEAGUE, "team_key"]]
    return fitted.join(spellings, same).select(
        *[fitted[c] for c in LEAGUE], "team", "matches", "fitted_pct",
        F.try_divide("rating_sum", "rated").alias("tracker_rating")).orderBy(*LEAGUE, "team")
