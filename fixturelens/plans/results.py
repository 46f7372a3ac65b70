"""Match-result tables: outcome mix, clear-pick coverage and pick accuracy.

A clear pick is the result whose predicted probability is strictly greater
than both others (``result_pick``); without one the result card makes no
prediction, so coverage and accuracy are reported separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturelens.functions.bands import pick_probability_band, result_score_band
from fixturelens.functions.measures import (count_where, mean, pct_known, pct_where,
                                            ratio_pct, row_count)
from fixturelens.functions.text import case_key
from fixturelens.operators.reshape import with_share
from fixturelens.plans.common import LEAGUE, in_app, result_is, settled_current
from fixturelens.schema import AWAY, DRAW, HOME, RESULT_SOURCE


def distribution(e: DataFrame) -> DataFrame:
    """Settled current-engine fixtures per result, with shares."""
    counts = settled_current(e).groupBy("result").agg(row_count().alias("fixtures"))
    return (with_share(counts, "fixtures", "share_pct")
            .orderBy(F.col("fixtures").desc(), "result"))


def pick_coverage(e: DataFrame) -> DataFrame:
    """Share of settled fixtures with a clear pick (always one row)."""
    n, clear = row_count(), F.count("result_pick")
    return settled_current(e).agg(n.alias("completed_fixtures"),
                                  clear.alias("clear_predictions"),
                                  ratio_pct(clear, n).alias("coverage_pct"))


def pick_accuracy(e: DataFrame) -> DataFrame:
    """Accuracy of the clear picks (always one row)."""
    rows = settled_current(e).filter(F.col("result_pick").isNotNull())
    n, correct = row_count(), count_where(F.col("result_correct") == 1)
    return rows.agg(n.alias("clear_predictions"), correct.alias("correct_predictions"),
                    ratio_pct(correct, n).alias("accuracy_pct"))


def league_pick_quality(e: DataFrame, min_fixtures: int = 5) -> DataFrame:
    """Per league: pick coverage, and accuracy when a pick is made."""
    n, clear = row_count(), F.count("result_pick")
    correct = count_where(F.col("result_correct") == 1)
    return (settled_current(e).groupBy(*LEAGUE)
            .agg(n.alias("fixtures"), clear.alias("clear_predictions"),
                 ratio_pct(clear, n).alias("coverage_pct"),
                 ratio_pct(correct, clear).alias("accuracy_when_predicted_pct"))
            .filter(F.col("fixtures") >= min_fixtures)
            .orderBy(F.col("accuracy_when_predicted_pct").desc_nulls_last(),
                     F.col("coverage_pct").desc(), *LEAGUE))


def by_competition_type(e: DataFrame) -> DataFrame:
    """Goals, BTTS rate and result mix per competition type.

    Types are grouped ignoring case and surrounding blanks and shown in their
    least spelling.  Counts and sums are first hash-aggregated per (type,
    spelling); only those few rows meet the string ``min``, which Spark can
    only sort-aggregate.
    """
    rows = settled_current(e).filter(F.col("competition_type").isNotNull())
    goals = F.col("score_home") + F.col("score_away")
    per_spelling = (rows.groupBy(case_key(F.col("competition_type")).alias("_type"),
                                 "competition_type")
                    .agg(row_count().alias("n"), F.sum(goals).alias("goals"),
                         F.count(goals).alias("goals_n"),
                         F.sum("btts_actual").alias("btts"),
                         F.count("btts_actual").alias("btts_n"),
                         count_where(result_is(HOME)).alias("home"),
                         count_where(result_is(DRAW)).alias("draw"),
                         count_where(result_is(AWAY)).alias("away")))
    totals = per_spelling.groupBy("_type").agg(
        F.min("competition_type").alias("competition_type"),
        *[F.sum(c).alias(c) for c in ("n", "goals", "goals_n", "btts", "btts_n",
                                      "home", "draw", "away")])
    n = F.col("n")
    return (totals.select(
        "competition_type", n.alias("fixtures"),
        F.round(F.try_divide(F.col("goals").cast("double"), F.col("goals_n")), 2)
        .alias("avg_total_goals"),
        ratio_pct(F.col("btts"), F.col("btts_n")).alias("btts_rate"),
        ratio_pct(F.col("home"), n).alias("home_win_rate"),
        ratio_pct(F.col("draw"), n).alias("draw_rate"),
        ratio_pct(F.col("away"), n).alias("away_win_rate"))
        .orderBy(F.col("fixtures").desc(), "competition_type"))


def _picked_v1(e: DataFrame, app_only: bool) -> DataFrame:
    rows = (settled_current(e)
            .filter(F.col("result_pick").isNotNull()
                    & (F.col("result_confidence_source") == RESULT_SOURCE)))
    return in_app(rows) if app_only else rows


def confidence_by_label(e: DataFrame, app_only: bool = False) -> DataFrame:
    """Pick accuracy per result confidence label."""
    rows = _picked_v1(e, app_only).filter(F.col("result_confidence_label").isNotNull())
    n, correct = row_count(), count_where(F.col("result_correct") == 1)
    return (rows.groupBy(F.col("result_confidence_label").alias("confidence_tier"),
                         F.col("result_confidence_source").alias("source"))
            .agg(n.alias("fixtures"), correct.alias("correct"),
                 ratio_pct(correct, n).alias("accuracy_pct"),
                 mean(F.col("result_confidence_score")).alias("avg_confidence_score"))
            .orderBy(F.col("accuracy_pct").desc(), "confidence_tier"))


def confidence_by_label_and_pick(e: DataFrame, app_only: bool = False) -> DataFrame:
    """Pick accuracy per confidence label and picked outcome."""
    rows = _picked_v1(e, app_only).filter(F.col("result_confidence_label").isNotNull())
    n, correct = row_count(), count_where(F.col("result_correct") == 1)
    return (rows.groupBy(F.col("result_confidence_label").alias("confidence_tier"),
                         F.col("result_pick").alias("predicted_result"))
            .agg(n.alias("fixtures"), ratio_pct(correct, n).alias("accuracy_pct"))
            .orderBy("confidence_tier", F.col("accuracy_pct").desc(), "predicted_result"))


def confidence_by_score_band(e: DataFrame, app_only: bool = False) -> DataFrame:
    """Pick accuracy per result confidence score band, highest band first."""
    rows = _picked_v1(e, app_only).filter(F.col("result_confidence_score").isNotNull())
    n, correct = row_count(), count_where(F.col("result_correct") == 1)
    return (rows.groupBy(result_score_band(F.col("result_confidence_score"))
                         .alias("score_band"))
            .agg(n.alias("fixtures"), ratio_pct(correct, n).alias("accuracy_pct"),
                 F.min("result_confidence_score").alias("_lowest"))
            .orderBy(F.col("_lowest").desc()).drop("_lowest"))


def calibration_by_band(e: DataFrame) -> DataFrame:
    """Calibration of the result picks: predicted probability against hit rate.

    Settled current-engine fixtures with a clear pick, banded by the picked
    result's predicted probability (the greatest of the three).  The gap is
    mean predicted probability minus the share of picks that came true, in
    percentage points; positive means the model is over-confident.
    """
    picked = F.greatest("result_home", "result_draw", "result_away")
    rows = (settled_current(e).filter(F.col("result_pick").isNotNull())
            .withColumn("_p", picked))
    hit = pct_where(F.col("result_correct") == 1, None)
    return (rows.groupBy(pick_probability_band(F.col("_p")).alias("probability_band"))
            .agg(row_count().alias("fixtures"),
                 F.round(F.avg("_p"), 1).alias("avg_pick_probability"),
                 F.round(hit, 1).alias("hit_rate_pct"),
                 F.round(F.avg("_p") - hit, 1).alias("calibration_gap_pp"),
                 F.min("_p").alias("_lowest"))
            .orderBy(F.col("_lowest").desc()).drop("_lowest"))


def league_calibration(e: DataFrame, min_picks: int = 5) -> DataFrame:
    """Per league: calibration of the clear result picks.

    Settled current-engine fixtures with a clear pick; mean predicted
    probability of the picked result against the share of picks that came
    true, for leagues with at least ``min_picks`` picks.  Most over-confident
    leagues (largest positive gap) first.
    """
    picked = F.greatest("result_home", "result_draw", "result_away")
    rows = (settled_current(e).filter(F.col("result_pick").isNotNull())
            .withColumn("_p", picked))
    hit = pct_where(F.col("result_correct") == 1, None)
    return (rows.groupBy(*LEAGUE)
            .agg(row_count().alias("picks"),
                 F.round(F.avg("_p"), 1).alias("avg_pick_probability"),
                 F.round(hit, 1).alias("hit_rate_pct"),
                 F.round(F.avg("_p") - hit, 1).alias("calibration_gap_pp"))
            .filter(F.col("picks") >= min_picks)
            .orderBy(F.col("calibration_gap_pp").desc(), F.col("picks").desc(), *LEAGUE))


def league_away_pick_accuracy(e: DataFrame, min_picks: int = 3) -> DataFrame:
    """Per league: how often an away pick was right."""
    away = F.col("result_away")
    rows = settled_current(e).filter((away > F.col("result_home"))
                                     & (away > F.col("result_draw")))
    n, correct = row_count(), count_where(result_is(AWAY))
    return (rows.groupBy(*LEAGUE)
            .agg(n.alias("away_predictions"), correct.alias("correct_away_predictions"),
                 ratio_pct(correct, n).alias("away_accuracy_pct"),
                 mean(away).alias("avg_predicted_away"))
            .filter(F.col("away_predictions") >= min_picks)
            .orderBy(F.col("away_accuracy_pct").desc(),
                     F.col("away_predictions").desc(), *LEAGUE))
