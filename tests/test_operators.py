"""Operators and rules on small hand-built rows, one case per tricky rule."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from fixturelens.functions.bands import (btts_probability_band, gap_band,
                                         tier_order)
from fixturelens.functions.measures import pct_known, pct_of_rows, ratio_pct
from fixturelens.operators import snapshots
from fixturelens.operators.merge import number_rows
from fixturelens.operators.reshape import rolling_mean, with_percentile
from fixturelens.operators.snapshots import (chosen_by_id, latest_of_history,
                                             latest_per_fixture, unique_snapshots)
from fixturelens.schema import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA


def snapshot(**values):
    """A tracker row: the given columns, every other column null."""
    row = {c: None for c in SNAPSHOT_COLUMNS}
    row.update(values)
    return tuple(row[c] for c in SNAPSHOT_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


T0 = datetime(2026, 1, 1, 8, 0)
T1 = datetime(2026, 1, 1, 9, 0)


def test_unique_snapshots_keeps_null_keys(spark):
    rows = [snapshot(id=1, fixture_id=1, tracking_date=date(2026, 1, 1), imported_at=T0),
            snapshot(id=2, fixture_id=1, tracking_date=date(2026, 1, 1), imported_at=T1),
            snapshot(id=3, fixture_id=None, tracking_date=date(2026, 1, 1)),
            snapshot(id=4, fixture_id=None, tracking_date=date(2026, 1, 1)),
            snapshot(id=5, fixture_id=2, tracking_date=None)]
    ids = sorted(r["id"] for r in unique_snapshots(frame(spark, rows)).collect())
    assert ids == [2, 3, 4, 5]


@pytest.mark.parametrize("value,band", [
    (85, "85-100"), (84, "70-84"), (70, "70-84"), (69, "60-69"), (50, "50-59"),
    (30, "30-39"), (29, "0-29"), (None, "0-29")])
def test_btts_probability_band_edges(spark, value, band):
    df = spark.createDataFrame([(value,)], "v int")
    assert df.select(btts_probability_band(F.col("v"))).first()[0] == band


@pytest.mark.parametrize("gap,label", [
    (30, "04: Large (21-30)"), (31, "05: Huge mismatch (30+)"),
    (-31, "05: Huge mismatch (30+)"), (5, "01: Very close (0-5)"), (6, "02: Close (6-10)")])
def test_gap_band_edges(spark, gap, label):
    df = spark.createDataFrame([(gap,)], "v int")
    assert df.select(gap_band(F.col("v"))).first()[0] == label


def test_rates_over_rows_and_over_known_values(spark):
    df = spark.createDataFrame([(1,), (0,), (None,)], "x int")
    row = df.agg(pct_of_rows(F.col("x")).alias("a"), pct_known(F.col("x")).alias("b")).first()
    assert (row["a"], row["b"]) == (33.3, 50.0)


def test_half_up_rounding_of_ties(spark):
    df = spark.createDataFrame([(49, 400), (1, 16), (0, 0)], "h long, n long")
    out = [r[0] for r in df.select(ratio_pct(F.col("h"), F.col("n"))).collect()]
    assert out == [12.3, 6.3, None]


def test_rolling_mean_skips_missing_days(spark):
    daily = spark.createDataFrame(
        [(date(2026, 1, 1), 10.0), (date(2026, 1, 3), 20.0), (date(2026, 1, 12), 40.0)],
        "d date, v double")
    out = [r["r"] for r in rolling_mean(daily, "v", "d", "r").orderBy("d").collect()]
    assert out == [10.0, 15.0, 40.0]


def test_percentile_single_league_and_null_metric(spark):
    one = spark.createDataFrame([("a", 50.0)], "k string, m double")
    assert with_percentile(one, "m", "p").first()["p"] == 0.0
    three = spark.createDataFrame([("a", None), ("b", 10.0), ("c", 20.0)],
                                  "k string, m double")
    out = {r["k"]: r["p"] for r in with_percentile(three, "m", "p").collect()}
    assert out == {"a": 0.0, "b": 0.5, "c": 1.0}


def test_tier_order_puts_unknown_tiers_first(spark):
    df = spark.createDataFrame([("low",), ("high",), ("x",), (None,), ("medium",)], "t string")
    out = [r["t"] for r in df.orderBy(tier_order(F.col("t")), "t").collect()]
    assert out[:2] in ([None, "x"], ["x", None]) and out[2:] == ["high", "medium", "low"]


def test_number_rows_matches_a_plain_ranking(spark):
    rows = [(datetime(2026, 1, 1 + (i % 3)), f"f{i % 2}", i) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "received_at timestamp, file_name string, line_no int")
    got = sorted((r["received_at"], r["file_name"], r["line_no"], r["row_number"])
                 for r in number_rows(df, bucket_lines=7).collect())
    want = [(*key, rank) for rank, key in enumerate(sorted(rows), start=1)]
    assert got == want


@pytest.mark.parametrize("choose", [unique_snapshots, latest_per_fixture])
@pytest.mark.parametrize("ids", ["near", "far apart", "repeated", "missing"])
def test_choice_by_id_equals_ranking_whole_rows(spark, monkeypatch, choose, ids):
    monkeypatch.setattr(snapshots, "BROADCAST_SETS", 3)
    number = {"near": lambda k: k - 30, "far apart": lambda k: k * 10**15,
              "repeated": lambda k: k // 2, "missing": lambda k: k or None}[ids]
    rows = [snapshot(id=number(k), fixture_id=k % 7 or None, venue=f"v{k % 7}-{k % 3}",
                     tracking_date=date(2026, 1, 1 + k % 3) if k % 5 else None,
                     imported_at=T1 if k % 4 else T0) for k in range(60)]
    history = frame(spark, rows)
    got, expected = (sorted(map(str, f.select("id", "fixture_id", "tracking_date", "imported_at").collect()))
                     for f in (chosen_by_id(history, choose), choose(history)))
    assert got == expected


def test_latest_rows_of_a_history_are_not_shuffled_whole(spark, tmp_path):
    rows = [snapshot(id=k, fixture_id=k % 9, tracking_date=date(2026, 1, 1)) for k in range(90)]
    frame(spark, rows).write.parquet(f"{tmp_path}/history")
    plan = latest_of_history(spark.read.parquet(f"{tmp_path}/history"))._jdf \
        .queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
