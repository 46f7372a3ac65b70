"""Recovery of the continuous import, driven batch by batch.

A micro-batch that fails after writing some of its outputs but before its
ledger row is re-run by Spark; it must then produce
the same evaluation set as an undisturbed run.  Files that are already
committed must change nothing.
"""

from __future__ import annotations

import shutil
import tempfile
from datetime import datetime

from pyspark.sql import functions as F
from fixturelens.schema import EXPORT_LINES_SCHEMA, SNAPSHOT_SCHEMA
from fixturelens.sources.tables import read_export_lines
from fixturelens.streaming.export_stream import (ImportState,
                                                 import_ledger, ledger,
                                                 loaded_rows, quarantine,
                                                 start_export_import)

COLUMNS = ["fixture_id", "id", "tracking_date", "result", "btts_correct",
           "strength_fulfilled", "result_correct", "league_name", "country"]


def _rows(df):
    return sorted((tuple(r) for r in df.select(*COLUMNS).collect()),
                  key=lambda r: tuple((v is None, str(v)) for v in r))


def _batches(spark, root, size=6):
    lines = read_export_lines(spark, root)
    order = [r["file_name"] for r in lines.groupBy("file_name")
             .agg(F.min("received_at").alias("t")).orderBy("t", "file_name").collect()]
    return [lines.filter(F.col("file_name").isin(order[i:i + size]))
            for i in range(0, len(order), size)]


HEADER = "fixture_id,tracking_date,result"


def _files(spark, files):
    """Export lines of files given as (path, arrival time, data lines); made up for the test."""
    rows = []
    for name, arrived, data in files:
        for number, line in enumerate([HEADER, *data], 1):
            rows.append((len(rows), name, number, line, datetime.fromisoformat(arrived)))
    return spark.createDataFrame(rows, EXPORT_LINES_SCHEMA).coalesce(2)


def test_ledger_has_one_row_per_delivery_day(spark, tmp_path):
    history = spark.createDataFrame([{"id": 40, "fixture_id": 1, "result": "HOME"}], SNAPSHOT_SCHEMA)
    history.write.parquet(f"{tmp_path}/history")
    state = ImportState(f"{tmp_path}/history", f"{tmp_path}/state")
    first = [("x/a.csv", "2026-05-20 09:00", ["1,2026-05-20,AWAY", "2,2026-05-20,", "?,2026-05-20,"]),
             ("y/a.csv", "2026-05-20 09:00", ["1,2026-05-20,DRAW", "3,2026-05-20,HOME"]),
             ("x/b.csv", "2026-05-21 09:00", [])]
    late = [("z/a.csv", "2026-05-20 23:00", ["4,2026-05-20,HOME"])]
    last = [("x/c.csv", "2026-05-22 09:00", ["5,2026-05-22,HOME", "6,,HOME"])]
    landing, checkpoint = f"{tmp_path}/landing", f"{tmp_path}/checkpoint"
    for wave, files in enumerate((first, first + late, last)):
        _files(spark, files).write.parquet(f"{landing}/{wave}")
        start_export_import(spark, f"{landing}/*", state, checkpoint, files_per_batch=100,
                            by_day=True).awaitTermination()
    got = sorted(map(tuple, import_ledger(spark, state).collect()))
    assert [r[:5] for r in got] == [("20260520", 3, 5, 1, 45), ("20260521", 1, 0, 0, 45),
                                    ("20260522", 1, 1, 1, 46)]
    assert all(r[5] for r in got)
    # Both files of one name and time are in, once.
    assert sorted((r["fixture_id"], r["id"] > 40) for r in loaded_rows(spark, state).collect()) == [
        (1, False), (1, True), (1, True), (2, True), (3, True), (4, True), (5, True)]
    assert sorted(r["reason"] for r in quarantine(spark, state).collect()) == ["bad_key", "missing_key"]
