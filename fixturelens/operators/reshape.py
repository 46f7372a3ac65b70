"""Reshaping operators shared by the reports.

* ``fan_out``        turn one wide aggregated row into several labelled rows
                     (one scan, conditional aggregates, then ``inline``).
* ``by_scope``       the all-leagues versus in-app comparison: always both
                     rows, also when a scope is empty.
* ``cards_long``     one row per fixture and prediction card.
* ``spread``         lowest / highest / unweighted mean of per-group rates.
* ``with_share``     share of each group in the total of an aggregated frame.
* ``with_percentile`` percent rank within a partition of an aggregated frame.
* ``rolling_mean``   trailing calendar-day mean over an aggregated daily frame.
* ``totals_of_earlier_months`` what was known at the start of each month.
* ``on_latest_dates`` keep rows on the n most recent dates (semi-join).

The windows here run only on frames that were aggregated first (one row per
league, card or day), never on fixture-level rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixturelens.schema import SCOPE_ALL, SCOPE_IN_APP


def fan_out(df: DataFrame, label_cols: str | Sequence[str],
            branches: Sequence[tuple[str | tuple[str, ...], dict[str, Column]]]) -> DataFrame:
    """Aggregate once, emit one output row per branch.

    ``branches`` is a list of (label, {output column: aggregate expression});
    a label is one value per name in ``label_cols``, and every branch must
    produce the same output columns.  A keyless aggregate always yields one
    row, so every branch row exists even on empty input.
    """
    label_names = [label_cols] if isinstance(label_cols, str) else list(label_cols)
    names = list(branches[0][1].keys())
    aggs, structs = [], []
    for i, (label, exprs) in enumerate(branches):
        values = (label,) if isinstance(label, str) else tuple(label)
        fields = [F.lit(v).alias(n) for n, v in zip(label_names, values)]
        for name in names:
            alias = f"_b{i}_{name}"
            aggs.append(exprs[name].alias(alias))
            fields.append(F.col(alias).alias(name))
        structs.append(F.struct(*fields))
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*structs)))


def by_scope(df: DataFrame, measures: Callable[[Column], dict[str, Column]],
             in_app_col: str = "in_app") -> DataFrame:
    """Rows 'ALL LEAGUES' and 'IN-APP LEAGUES' from one pass over ``df``.

    ``measures(scope)`` returns aggregate expressions restricted to the rows
    where the boolean ``scope`` column holds.
    """
    in_app = F.coalesce(F.col(in_app_col), F.lit(False))
    return fan_out(df, "scope", [(SCOPE_ALL, measures(F.lit(True))),
                                 (SCOPE_IN_APP, measures(in_app))])


def cards_long(evaluation: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per fixture and card with a known outcome.

    BTTS: fulfilled = btts_correct; Strength: only rated fixtures (both
    overall ratings present and different), fulfilled = stronger side won;
    Result: fulfilled = result_correct.  Rows with a null outcome are dropped.
    """
    def card(name: str, tier: str, score: str, fulfilled: str) -> Column:
        return F.struct(F.lit(name).alias("card"),
                        F.col(tier).alias("confidence_tier"),
                        F.col(score).cast("int").alias("confidence_score"),
                        F.col(fulfilled).cast("int").alias("fulfilled"))

    cards = F.array(
        card("BTTS", "btts_confidence_label", "btts_confidence_score", "btts_correct"),
        card("Strength", "team_strength_confidence_label",
             "team_strength_confidence_score", "stronger_won"),
        card("Result", "result_confidence_label", "result_confidence_score",
             "result_correct"),
    )
    return (evaluation.select(*keys, F.inline(cards))
            .filter(F.col("fulfilled").isNotNull()))


def spread(rates: DataFrame, rate_col: str, names: tuple[str, str, str, str],
           digits: int = 1) -> dict[str, Column]:
    """Aggregates lowest, highest, unweighted mean and count of a rate column."""
    low, high, avg, count = names
    rate = F.col(rate_col)
    return {low: F.min(rate), high: F.max(rate),
            avg: F.round(F.avg(rate), digits), count: F.count(rate)}


def with_share(df: DataFrame, count_col: str, share_col: str,
               digits: int = 1) -> DataFrame:
    """Add 100 x count / total count over the whole (aggregated) frame."""
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(
        share_col, F.round(F.try_divide(F.lit(100.0) * F.col(count_col), total), digits))


def with_percentile(df: DataFrame, metric_col: str, out_col: str,
                    by: Sequence[str] = ()) -> DataFrame:
    """Percent rank of a metric within ``by``; null metrics rank lowest."""
    window = Window.partitionBy(*by).orderBy(F.col(metric_col).asc_nulls_first())
    return df.withColumn(out_col, F.percent_rank().over(window))


def rolling_mean(daily: DataFrame, value_col: str, date_col: str, out_col: str,
                 by: Sequence[str] = (), days: int = 7) -> DataFrame:
    """Mean of the non-null values on dates d-(days-1)..d that exist."""
    window = (Window.partitionBy(*by).orderBy(F.unix_date(F.col(date_col)))
              .rangeBetween(-(days - 1), 0))
    return daily.withColumn(out_col, F.avg(value_col).over(window))


def totals_of_earlier_months(monthly: DataFrame, keys: Sequence[str], totals: Sequence[str],
                             last_month: date | None) -> DataFrame:
    """Per group and month, the sums of ``totals`` over all months before it.

    ``monthly`` has one row per group and ``month`` (its first day).  A group
    appears from the month after its first one up to ``last_month``, also in
    months without rows of its own.
    """
    by_month = Window.partitionBy(*keys).orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = monthly.withColumns({
        "_until": F.coalesce(F.lead("month").over(by_month), F.lit(last_month).cast("date")),
        **{c: F.sum(c).over(so_far) for c in totals}})
    return held.filter("month < _until").select(*keys, *totals, F.explode(F.expr(
        "sequence(add_months(month, 1), _until, interval 1 month)")).alias("month"))


def on_latest_dates(df: DataFrame, date_col: str, n: int = 7) -> DataFrame:
    """Rows whose date is among the n greatest distinct non-null dates.

    The date list has at most n rows, so it is broadcast to a semi-join.
    """
    dates = (df.select(date_col).filter(F.col(date_col).isNotNull()).distinct()
             .orderBy(F.col(date_col).desc()).limit(n))
    return df.join(F.broadcast(dates), on=date_col, how="left_semi")
