"""Reports on every tracked prediction, not only on a fixture's latest one.

A fixture is predicted anew each day until it is played.  These reports judge
the earlier predictions by the fixture's final outcome, check whether stored
outcomes can be trusted, and correct stated probabilities by what came true.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixturelens.functions.measures import pct_known, ratio_pct, row_count
from fixturelens.functions.text import vocab_lower, vocab_upper
from fixturelens.operators.evaluation import with_outcome_flags
from fixturelens.operators.reshape import cards_long, totals_of_earlier_months
from fixturelens.operators.snapshots import unique_snapshots
from fixturelens.plans.common import LEAGUE, app_status, current_engine, settled
from fixturelens.schema import AWAY, CURRENT_ENGINE, DRAW, HOME

# The outcome flag of each prediction card.
CARD_FLAGS = {"BTTS": "btts_correct", "Strength": "stronger_won", "Result": "result_correct"}
PREDICTION_COLUMNS = ["id", "imported_at", "fixture_id", "tracking_date", "model_version",
                      "prediction_engine_version", "btts_yes", "overall_home", "overall_away",
                      "result_home", "result_draw", "result_away", "league_ranking_pct"]


def judged_predictions(snapshots: DataFrame, e: DataFrame) -> DataFrame:
    """Each prediction made up to the match day, judged by the fixture's final outcome.

    One row per settled fixture and tracking day, with ``lead_days`` before the
    match; whatever outcome the snapshot itself holds plays no part.
    """
    outcomes = settled(e).filter("fixture_id is not null and fixture_date is not null").select(
        "fixture_id", "fixture_date", "score_home", "score_away", "result")
    rows = unique_snapshots(snapshots.select(*PREDICTION_COLUMNS)).join(outcomes, "fixture_id")
    return with_outcome_flags(
        rows.withColumn("lead_days", F.date_diff("fixture_date", "tracking_date"))
        .filter("lead_days >= 0"))


def accuracy_by_lead_day(snapshots: DataFrame, e: DataFrame) -> DataFrame:
    """Accuracy of each card by the days between prediction and match, current engine."""
    rows = judged_predictions(snapshots, e).filter(
        vocab_lower(F.col("prediction_engine_version")) == CURRENT_ENGINE)
    cards = F.array(*[F.struct(F.lit(card).alias("card"), F.col(flag).alias("fulfilled"))
                      for card, flag in CARD_FLAGS.items()])
    return (rows.select("lead_days", F.inline(cards)).filter("fulfilled is not null")
            .groupBy("lead_days", "card")
            .agg(row_count().alias("predictions"),
                 pct_known(F.col("fulfilled")).alias("accuracy_pct"))
            .orderBy("lead_days", "card"))


def model_upgrades(snapshots: DataFrame, e: DataFrame) -> DataFrame:
    """Old against new model on fixtures whose model changed from one prediction to the next.

    ``corrected`` counts cards that were wrong before and right after the
    change, ``spoiled`` the reverse.
    """
    by_day = Window.partitionBy("fixture_id").orderBy("tracking_date")
    before = {f"_{c}": F.lag(c).over(by_day) for c in ["model_version", *CARD_FLAGS.values()]}
    changes = (judged_predictions(snapshots, e).filter("model_version is not null")
               .withColumns(before).filter("_model_version != model_version"))
    cards = F.array(*[F.struct(F.lit(card).alias("card"), F.col(f"_{flag}").alias("old"),
                               F.col(flag).alias("new")) for card, flag in CARD_FLAGS.items()])
    return (changes.select(F.col("_model_version").alias("from_model"),
                           F.col("model_version").alias("to_model"), F.inline(cards))
            .filter("old is not null and new is not null")
            .groupBy("from_model", "to_model", "card")
            .agg(row_count().alias("cases"),
                 pct_known(F.col("old")).alias("old_accuracy_pct"),
                 pct_known(F.col("new")).alias("new_accuracy_pct"),
                 F.count_if(F.col("new") > F.col("old")).alias("corrected"),
                 F.count_if(F.col("new") < F.col("old")).alias("spoiled"))
            .orderBy("from_model", "to_model", "card"))


def settlement_audit(snapshots: DataFrame) -> DataFrame:
    """Fixtures whose outcome can't be trusted, one row per fixture and issue.

    * changed: settled snapshots give different results
    * reverted: the latest snapshot is pending, an earlier one was settled
    * overdue: never settled, though tracking went on after the match day
    * score_mismatch: the latest result isn't the one its score gives

    Each fixture's snapshots are reduced by plain aggregates, so its rows are
    combined before they are shuffled.
    """
    rows = snapshots.filter("fixture_id is not null").withColumn("result", vocab_upper(F.col("result")))
    last_day = rows.agg(F.max("tracking_date")).first()[0]
    order = ["tracking_date", "imported_at", "id"]  # a null ranks as earliest
    result = F.when(F.col("result") != "", F.col("result"))
    fixtures = rows.groupBy("fixture_id").agg(
        F.max(F.struct(*order, result.alias("result"), "fixture_date", "score_home",
                       "score_away")).alias("latest"),
        F.max(F.when(result.isNotNull(), F.struct(*order, "result"))).alias("settled"),
        (F.min(result) != F.max(result)).alias("changed"))
    home, away = F.col("latest.score_home"), F.col("latest.score_away")
    by_score = F.when(home > away, HOME).when(home < away, AWAY).when(home == away, DRAW)
    pending, never = F.col("latest.result").isNull(), F.col("settled").isNull()
    issues = F.array_compact(F.array(
        F.when(F.col("changed"), "changed"),
        F.when(pending & ~never, "reverted"),
        F.when(never & (F.col("latest.fixture_date") < F.lit(last_day).cast("date")), "overdue"),
        F.when(F.col("latest.result") != by_score, "score_mismatch")))
    return fixtures.select(
        "fixture_id", F.explode(issues).alias("issue"), F.col("settled.result").alias("last_result"),
        F.col("latest.fixture_date").alias("fixture_date"),
        F.col("latest.tracking_date").alias("last_tracking_date"))


def rising_means(hits: list[int], counts: list[int]) -> list[float]:
    """The nondecreasing values closest to the rates ``hits / counts``, by squares.

    Neighbouring groups whose rates fall are pooled until none do.
    """
    pools: list[list[int]] = []  # hits, rows, groups
    for hit, count in zip(hits, counts):
        pools.append([hit, count, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return [hit / count for hit, count, groups in pools for _ in range(groups)]


def _curves(months: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in months:
        part["curve"] = [[100.0 * v for v in rising_means([p["hits"] for p in points],
                                                          [p["n"] for p in points])]
                         for points in part["points"]]
        part["stated"] = [[p["btts_yes"] for p in points] for points in part["points"]]
        yield part[["month", "training_fixtures", "stated", "curve"]]


def recalibrated_btts(e: DataFrame) -> DataFrame:
    """Each fixture's BTTS probability, corrected by the outcomes of earlier months.

    A month's curve rises with the stated probability and fits the outcomes of
    all months before.  It is fitted on one row per stated percentage.  A
    percentage not seen before takes the value of the next lower one.
    Fixtures of the first month have nothing to learn from and are left out.
    """
    rows = (current_engine(e)
            .filter("fixture_id is not null and fixture_date is not null and btts_yes is not null")
            .select("fixture_id", F.trunc("fixture_date", "month").alias("month"), "btts_yes",
                    F.when(F.col("settled"), F.col("btts_actual")).alias("actual")))
    monthly = rows.filter("actual is not null").groupBy("btts_yes", "month").agg(
        F.sum("actual").alias("hits"), row_count().alias("n"))
    last_month = rows.agg(F.max("month")).first()[0]
    training = totals_of_earlier_months(monthly, ["btts_yes"], ["hits", "n"], last_month)
    curves = (training.groupBy("month").agg(
        F.sum("n").alias("training_fixtures"),
        F.array_sort(F.collect_list(F.struct("btts_yes", "hits", "n"))).alias("points"))
        .mapInPandas(_curves, "month date, training_fixtures long, stated array<int>, "
                              "curve array<double>"))
    return rows.join(curves, "month").select(
        "fixture_id", F.date_format("month", "yyyy-MM").alias("month"), "btts_yes",
        "training_fixtures", F.expr(
            "curve[greatest(size(filter(stated, s -> s <= btts_yes)), 1) - 1]")
        .alias("recalibrated_yes"))


def skill_over_base_rates(e: DataFrame) -> DataFrame:
    """Squared error of the stated probabilities against each league's usual outcomes.

    Usual are the shares of the outcomes in the league's earlier months, under
    any engine.  Per month and card, ``skill_pct`` is the part of the baseline's
    error that the current engine avoids.  Fixtures are read once, into one row per
    league, month and card; the baseline's error follows from their counts.
    """
    result, total = F.col("result"), F.expr("result_home + result_draw + result_away")
    stated = [F.try_divide(F.col(c), total) for c in ("result_home", "result_draw", "result_away")]
    outcomes = range(3)

    def card(name: str, happened: list[Column], chances: list[Column]) -> Column:
        return F.struct(F.lit(name).alias("card"),
                        *[c.cast("int").alias(f"is_{k}") for k, c in enumerate(happened)],
                        *[c.cast("double").alias(f"p_{k}") for k, c in enumerate(chances)])

    rows = (settled(e).filter("fixture_date is not null").select(
        *LEAGUE, F.date_format("fixture_date", "yyyy-MM").alias("month"),
        (F.col("prediction_engine_version") == CURRENT_ENGINE).alias("current"), F.inline(F.array(
            card("BTTS", [F.col("btts_actual"), 1 - F.col("btts_actual"), F.lit(0)],
                 [F.col("btts_yes") / 100, 1 - F.col("btts_yes") / 100, F.lit(0)]),
            card("Result", [F.when(result.isin(HOME, DRAW, AWAY), result == r) for r in (HOME, DRAW, AWAY)],
                 [F.when(total > 0, p) for p in stated]))))
        .filter("is_0 is not null")
        .withColumn("error", F.when(F.col("current"), sum(
            (F.col(f"p_{k}") - F.col(f"is_{k}")) ** 2 for k in outcomes))))
    judged = F.col("error").isNotNull()
    monthly = rows.groupBy("card", *LEAGUE, "month").agg(
        F.count("error").alias("fixtures"), F.sum("error").alias("error"),
        *[F.sum(f"is_{k}").alias(f"n_{k}") for k in outcomes],
        *[F.coalesce(F.sum(F.when(judged, F.col(f"is_{k}"))), F.lit(0)).alias(f"judged_{k}")
          for k in outcomes])
    earlier = Window.partitionBy("card", *LEAGUE).orderBy("month").rowsBetween(
        Window.unboundedPreceding, -1)
    known = monthly.withColumns({f"n_{k}": F.sum(f"n_{k}").over(earlier) for k in outcomes})
    usual = [F.expr(f"n_{k} / (n_0 + n_1 + n_2)") for k in outcomes]
    base = F.col("fixtures") * (1 + sum(u * u for u in usual)) - 2 * sum(
        F.col(f"judged_{k}") * u for k, u in enumerate(usual))
    errors = known.filter("fixtures > 0 and n_0 is not null").withColumn("base", base)
    return (errors.groupBy("month", "card")
            .agg(F.sum("fixtures").alias("fixtures"),
                 (F.sum("error") / F.sum("fixtures")).alias("model_error"),
                 (F.sum("base") / F.sum("fixtures")).alias("base_error"))
            .withColumn("skill_pct", 100 * (1 - F.try_divide("model_error", "base_error")))
            .orderBy("month", "card"))


def upcoming_trust(e: DataFrame, decided: DataFrame, today: date | None,
                   min_record: int = 5) -> DataFrame:
    """Each coming match's predictions with what their confidence tier was worth so far.

    The record is that of the card and tier in the match's league, or in all
    leagues where the league has fewer than ``min_record`` outcomes.  ``decided``
    has the league decisions, and matches from ``today`` on count as coming.
    Fixtures meet only tables of one row per league, card and tier.
    """
    e = current_engine(e)
    records = cards_long(settled(e), LEAGUE).groupBy("card", "confidence_tier", *LEAGUE).agg(
        row_count().alias("n"), F.sum("fulfilled").alias("hits"))
    overall = records.groupBy("card", "confidence_tier").agg(
        F.sum("n").alias("all_n"), F.sum("hits").alias("all_hits"))

    def card(name: str, prediction: Column, tier: str) -> Column:
        return F.struct(F.lit(name).alias("card"), prediction.alias("prediction"),
                        F.col(tier).alias("confidence_tier"))

    coming = (e.filter(~F.col("settled") & F.col("fixture_id").isNotNull()
                       & (F.col("fixture_date") >= F.lit(today).cast("date")))
              .select("fixture_id", "fixture_date", *LEAGUE, app_status().alias("app_status"),
                      F.inline(F.array(
                          card("BTTS", F.when(F.col("btts_yes") >= 50, "YES").when(
                              F.col("btts_yes") < 50, "NO"), "btts_confidence_label"),
                          card("Strength", F.when(F.col("overall_home") > F.col("overall_away"), HOME).when(
                              F.col("overall_home") < F.col("overall_away"), AWAY),
                              "team_strength_confidence_label"),
                          card("Result", F.col("result_pick"), "result_confidence_label"))))
              .filter("prediction is not null"))

    def look_up(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
        table = table.withColumnsRenamed({k: f"_{k}" for k in keys})
        found = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]  # null is a value
        return rows.join(table, found, "left").drop(*[f"_{k}" for k in keys])

    rows = look_up(coming, records, ["card", "confidence_tier", *LEAGUE])
    rows = look_up(rows, overall, ["card", "confidence_tier"])
    rows = look_up(rows, decided.select(*LEAGUE, "app_status", "decision_band"), [*LEAGUE, "app_status"])
    own = F.coalesce(F.col("n") >= min_record, F.lit(False))
    count = F.when(own, F.col("n")).otherwise(F.coalesce("all_n", F.lit(0)))
    return rows.select(
        "fixture_id", "card", "fixture_date", "prediction", "confidence_tier",
        F.when(own, "LEAGUE").otherwise("ALL").alias("record_scope"), count.alias("record_predictions"),
        ratio_pct(F.when(own, F.col("hits")).otherwise(F.col("all_hits")), count).alias("record_pct"),
        "decision_band").orderBy("fixture_date", "fixture_id", "card")
