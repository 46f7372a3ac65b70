"""Report values worked out by hand from seven fixtures of one league."""

from __future__ import annotations

import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from fixturelens import jobs
from fixturelens.functions.text import fold_key
from fixturelens.operators.merge import deliveries, merge_history, new_snapshot_rows
from fixturelens.schema import EXPORT_TARGET_COLUMNS, HOME, SNAPSHOT_TYPES
from fixturelens.sources.export import parse_export_date
from test_operators import frame, snapshot


def fixtures():
    # btts_yes, score, ratings, result, probabilities, btts label
    games = [(60, (1, 1), (70, 60), "DRAW", (50, 30, 20), "high"),
             (60, (2, 0), (70, 60), "HOME", (50, 30, 20), "high"),
             (40, (0, 0), (50, 50), "DRAW", (40, 40, 20), "low"),
             (40, (0, 1), (50, 60), "AWAY", (20, 30, 50), "low"),
             (70, (3, 2), (None, None), "HOME", (20, 30, 50), "low"),
             (70, (None, None), (60, 70), "HOME", (60, 30, 10), "medium"),
             (70, (None, None), (60, 70), None, (60, 30, 10), "high")]
    return [snapshot(
        id=k, fixture_id=k, fixture_date=date(2026, 1, 1 + k), tracking_date=date(2026, 1, 1),
        league_name="Alpha", country="X", btts_yes=yes, btts_no=100 - yes, score_home=score[0],
        score_away=score[1], overall_home=ratings[0], overall_away=ratings[1], result=result,
        result_home=p[0], result_draw=p[1], result_away=p[2], prediction_engine_version="v3.0",
        btts_confidence_label=label, btts_confidence_score=50,
        btts_confidence_source="btts_confidence_v1")
        for k, (yes, score, ratings, result, p, label) in enumerate(games)]


def test_dates_with_more_digits_are_unreadable(spark):
    texts = ["2026-05-20", "2026-05-209", "Wed May 20 2026 00:00", "Wed May 20 20267", "2026-05-20T1"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_export_date(F.col("t"))).collect()
    assert [r[0] and r[0].day for r in got] == [20, None, 20, None, 20]


def test_names_compare_without_any_accents(spark):
    names = [("Giải Việt",), ("Giai Viet ",), ("GIAI VIẸT",)]
    got = spark.createDataFrame(names, "n string").select(fold_key(F.col("n"))).distinct().collect()
    assert [r[0] for r in got] == ["giai viet"]


def materialised(spark, df):
    """The frame's rows without the plan behind them, as after storing it."""
    return spark.createDataFrame(df.collect(), df.schema)


def delivery(spark, folder, fixture_id, result):
    """One accepted export line, as the import classifies it."""
    fields = {c: None for c in EXPORT_TARGET_COLUMNS}
    fields |= {"fixture_id": fixture_id, "tracking_date": date(2026, 1, 1), "result": result}
    row = spark.range(1).select(*[F.lit(v).cast(SNAPSHOT_TYPES[c]).alias(c) for c, v in fields.items()])
    row = row.withColumns({
        "line_no": F.lit(2), "file_name": F.lit(f"{folder}/a.csv"), "source_file_name": F.lit("a.csv"),
        "received_at": F.lit(datetime(2026, 1, 2)), "imported_at": F.lit(datetime(2026, 1, 2)),
        "prediction_engine_version": F.lit("v3.0"), "import_batch_id": F.lit("20260102"),
        "reject_reason": F.lit(None).cast("string")})
    return materialised(spark, row)


def test_files_of_one_name_and_time_all_load_once(spark):
    history = frame(spark, [snapshot(id=1, fixture_id=9, tracking_date=date(2026, 1, 1))])
    one = delivery(spark, "x", 1, "HOME")
    two = delivery(spark, "y", 2, "AWAY")
    rival = delivery(spark, "z", 1, "DRAW")  # the same fixture, day and time
    merged, applied = history, None
    for files in (one, one.unionByName(two), one.unionByName(two).unionByName(rival)):
        merged = materialised(spark, merge_history(
            merged, new_snapshot_rows(merged, files, applied=applied)))
        applied = materialised(spark, deliveries(files))
    got = sorted((r["fixture_id"], r["id"], r["result"]) for r in merged.collect())
    assert [g[0] for g in got] == [1, 2, 9]
    again = merge_history(merged, new_snapshot_rows(
        merged, one.unionByName(two).unionByName(rival), applied=applied))
    assert sorted((r["fixture_id"], r["id"], r["result"]) for r in again.collect()) == got


def test_reports_see_rows_appended_in_the_same_session(spark):
    root = tempfile.mkdtemp(dir="/tmp")
    table = f"{root}/tracker_snapshots.parquet"
    frame(spark, fixtures()[:3]).write.parquet(table)
    assert jobs.evaluation_latest(spark, root).count() == 3
    frame(spark, fixtures()[3:]).write.mode("append").parquet(table)
    assert jobs.evaluation_latest(spark, root).count() == 7
