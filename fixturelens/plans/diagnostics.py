"""Where and when the model goes wrong: drift, lasting changes, and bad conditions.

Fixtures are counted first (by value, by day, or by the conditions they meet);
every search then works on the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixturelens.functions.measures import ratio_pct, row_count
from fixturelens.functions.text import vocab_lower
from fixturelens.operators.reshape import cards_long
from fixturelens.plans.common import LEAGUE, app_status, settled_current

DRIFT_FIELDS = [
    "btts_yes", "result_home", "result_draw", "result_away", "attack_home", "attack_away",
    "defence_home", "defence_away", "form_home", "form_away", "overall_home", "overall_away",
    "matches_analysed", "btts_confidence_score", "team_strength_confidence_score",
    "result_confidence_score"]


def drift_by_month(e: DataFrame) -> DataFrame:
    """Per month and field: missing share, median, and the shift since the month before.

    The shift is the greatest distance between the two months' cumulative shares
    (Kolmogorov-Smirnov), 0 for equal distributions.  A month's values are counted
    once and compared with both its neighbours.
    """
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("int").alias("value"))
                       for c in DRIFT_FIELDS])
    counts = (e.filter("fixture_id is not null and fixture_date is not null")
              .select(F.trunc("fixture_date", "month").alias("month"), F.inline(fields))
              .groupBy("month", "field", "value").agg(row_count().alias("n")))
    none = F.lit(0).cast("long")
    sides = counts.select("field", "value", F.inline(F.array(
        F.struct("month", F.col("n").alias("own"), none.alias("before")),
        F.struct(F.add_months("month", 1).alias("month"), none.alias("own"), F.col("n").alias("before")))))
    group = ["month", "field"]
    upto = Window.partitionBy(*group).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    known = F.col("value").isNotNull()
    steps = (sides.groupBy(*group, "value").agg(F.sum("own").alias("own"), F.sum("before").alias("before"))
             .withColumns({f"{c}_{name}": F.sum(F.when(known, F.col(c))).over(window)
                           for c in ("own", "before")
                           for name, window in (("upto", upto), ("all", Window.partitionBy(*group)))}))
    distance = F.abs(F.try_divide("own_upto", "own_all") - F.try_divide("before_upto", "before_all"))
    return (steps.groupBy(*group)
            .agg(F.sum("own").alias("fixtures"),
                 F.sum(F.when(~known, F.col("own")).otherwise(0)).alias("missing"),
                 F.min(F.when((F.col("own_upto") * 2 >= F.col("own_all")) & (F.col("own_all") > 0),
                              F.col("value"))).alias("median"),
                 F.max(F.when(known, distance)).alias("shift"))
            .filter("fixtures > 0")
            .select(F.date_format("month", "yyyy-MM").alias("month"), "field", "fixtures",
                    ratio_pct(F.col("missing"), F.col("fixtures")).alias("missing_pct"), "median", "shift")
            .orderBy("month", "field"))


# Weight beyond which a stretch is split; about 1 in 100 even stretches reaches it.
CHANGE_WEIGHT = 1.63


def even_stretches(n: np.ndarray, hits: np.ndarray) -> list[tuple[int, int]]:
    """First and last index of the stretches of days between lasting changes of ``hits / n``.

    A stretch is split where the hits up to a day are furthest from their even
    share, as long as that is further than chance explains.
    """
    found, waiting = [], [(0, len(n))]
    while waiting:
        start, end = waiting.pop()
        rows, hit = np.cumsum(n[start:end]), np.cumsum(hits[start:end])
        total, all_hits = int(rows[-1]), int(hit[-1])
        off = np.abs(total * hit[:-1] - rows[:-1] * all_hits)
        spread = (total * all_hits * (total - all_hits)) ** 0.5
        if spread and len(off) and off.max() > CHANGE_WEIGHT * spread:
            cut = start + int(off.argmax()) + 1
            waiting += [(cut, end), (start, cut)]
        else:
            found.append((start, end - 1))
    return found


def _stretches(series: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in series:
        for row in part.itertuples(index=False):
            n = np.array([d["n"] for d in row.days], np.int64)
            hits = np.array([d["hits"] for d in row.days], np.int64)
            yield pd.DataFrame([
                (row.league_name, row.country, row.card, row.days[a]["fixture_date"],
                 row.days[b]["fixture_date"], n[a:b + 1].sum(), hits[a:b + 1].sum())
                for a, b in even_stretches(n, hits)],
                columns=[*LEAGUE, "card", "from_date", "to_date", "predictions", "hits"])


def accuracy_change_points(e: DataFrame) -> DataFrame:
    """Per league and card, the stretches of time in which accuracy stayed the same.

    A series is searched as one count a day, however many fixtures a day has.
    """
    days = (cards_long(settled_current(e).filter("fixture_date is not null"), [*LEAGUE, "fixture_date"])
            .groupBy(*LEAGUE, "card", "fixture_date")
            .agg(row_count().alias("n"), F.sum("fulfilled").alias("hits")))
    return (days.groupBy(*LEAGUE, "card")
            .agg(F.sort_array(F.collect_list(F.struct("fixture_date", "n", "hits"))).alias("days"))
            .mapInPandas(_stretches, "league_name string, country string, card string, from_date date, "
                                     "to_date date, predictions long, hits long")
            .withColumn("accuracy_pct", ratio_pct(F.col("hits"), F.col("predictions"))).drop("hits")
            .orderBy(*LEAGUE, "card", "from_date"))


CONDITION_FIELDS = ["league_name", "country", "competition_type", "btts_verdict", "strength_verdict",
                    "model_version", "confidence_tier", "app_status", "weekday"]


# Numbers of a card's conditions are below this, so that three fit in one long.
CONDITION_NUMBERS = 1024


def _smaller_sets(conditions: str, one: str, two: str, three: str) -> Column:
    """All sets of one to three of the ordered ``conditions``, built from a, b and c."""
    return F.expr(f"""flatten(transform({conditions}, (a, i) -> concat(array({one}), flatten(transform(
        slice({conditions}, i + 2, 99), (b, j) -> concat(array({two}), transform(
        slice({conditions}, i + j + 3, 99), c -> {three})))))))""")


def wrong_conditions(e: DataFrame, min_share_pct: int = 1) -> DataFrame:
    """Sets of up to three conditions under which a card is wrong more often than under any fewer.

    Only sets that ``min_share_pct`` percent of the card's predictions meet
    count.  Such a set consists of conditions that are as frequent by themselves,
    at most 100 / ``min_share_pct`` for each field and card, so all others are
    dropped before predictions are counted by what they meet.
    """
    keys = [c for c in CONDITION_FIELDS if c not in ("confidence_tier", "app_status", "weekday")]
    rows = cards_long(
        settled_current(e).filter("fixture_id is not null").withColumns({
            "app_status": app_status(), "weekday": F.date_format("fixture_date", "EEEE")}),
        [*keys, "app_status", "weekday"])
    met = F.array_compact(F.array(*[
        F.when(vocab_lower(F.col(c)) != "", F.concat(F.lit(f"{c}="), vocab_lower(F.col(c))))
        for c in CONDITION_FIELDS]))
    rows = rows.groupBy("card", F.array_sort(met).alias("met")).agg(
        row_count().alias("n"), F.sum(1 - F.col("fulfilled")).alias("wrong"))
    sums = [F.sum("n").alias("n"), F.sum("wrong").alias("wrong")]
    cards = rows.groupBy("card").agg(F.sum("n").alias("card_n"), F.sum("wrong").alias("card_wrong"))
    enough = F.col("n") * 100 >= F.col("card_n") * min_share_pct
    frequent = (rows.select("card", F.explode("met").alias("one"), "n", "wrong").groupBy("card", "one")
                .agg(*sums).join(F.broadcast(cards), "card").filter(enough)  # three cards
                .groupBy("card").agg(F.array_sort(F.collect_set("one")).alias("frequent")))
    second, third = f"a + b * {CONDITION_NUMBERS}", f"c * {CONDITION_NUMBERS ** 2}"
    sets = (rows.join(F.broadcast(frequent), "card")  # at most 900 conditions a card
            .groupBy("card", F.expr("transform(array_intersect(met, frequent), "
                                    "x -> array_position(frequent, x))").alias("met")).agg(*sums)
            .select("card", F.explode(_smaller_sets("met", "a", second, f"{second} + {third}")).alias("code"),
                    "n", "wrong")
            .groupBy("card", "code").agg(*sums)
            .join(F.broadcast(cards), "card").filter(enough)
            .join(F.broadcast(frequent), "card")
            .withColumn("met", F.expr(f"""transform(filter(array(
                code % {CONDITION_NUMBERS}, code div {CONDITION_NUMBERS} % {CONDITION_NUMBERS},
                code div {CONDITION_NUMBERS ** 2}), k -> k > 0), k -> frequent[cast(k as int) - 1])"""))
            .drop("frequent", "code")
            .withColumn("share", F.col("wrong") / F.col("n")))
    within = sets.filter("size(met) > 1").select(
        "card", "met", F.explode(F.filter(
            _smaller_sets("met", "array(a)", "array(a, b)", "array(a, b, c)"),
            lambda part: F.size(part) < F.size("met"))).alias("part"))
    parts = sets.select("card", F.col("met").alias("part"), F.col("share").alias("part_share"))
    worst = within.join(parts, ["card", "part"]).groupBy("card", "met").agg(
        F.max("part_share").alias("part_share"))
    usual = F.col("card_wrong") / F.col("card_n")
    return (sets.join(worst, ["card", "met"], "left")
            .filter(F.col("share") > F.greatest(usual, F.coalesce("part_share", F.lit(0.0))))
            .select("card", F.array_join("met", " & ").alias("conditions"), F.col("n").alias("predictions"),
                    "wrong", (F.col("share") / usual).alias("lift"))
            .orderBy("card", F.col("lift").desc(), "conditions"))
