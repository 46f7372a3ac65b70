"""The published tracker and the import of a folder of CSV files."""

from __future__ import annotations

import tempfile
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from fixturelens import jobs
from fixturelens.operators import accuracy
from fixturelens.schema import SNAPSHOT_COLUMNS


def _rows(df, columns=SNAPSHOT_COLUMNS):
    return sorted(map(str, df.select(*columns).collect()))


def _counting(e):
    """(month, card, fixture) -> value, for what counts in the accuracy figures."""
    flags = {"BTTS": "btts_correct", "Strength": "strength_fulfilled", "Result": "result_correct"}
    return {(r["fixture_date"].strftime("%Y-%m"), card, r["fixture_id"]): r[flag]
            for r in e.where("settled and prediction_engine_version = 'v3.0' and fixture_id is not null "
                             "and fixture_date is not null").collect()
            for card, flag in flags.items() if r[flag] is not None}


def _percent(values):
    share = Decimal(100 * sum(values)) / len(values) if values else None
    return share and float(share.quantize(Decimal("0.1"), ROUND_HALF_UP))


def test_folder_import_numbers_lines_across_splits(spark, tmp_path):
    header = "fixture_id,tracking_date,result,btts_yes\n"
    for name, first in (("a b+c/day.csv", 1), ("ä/day.csv", 1000)):
        file = tmp_path / name
        file.parent.mkdir()
        file.write_text(header + "".join(
            f"{first + k},2026-05-20,HOME,{k}\r\n" for k in range(500)) + "\nx,2026-05-20,,\n",
            encoding="utf-8", newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        rows = jobs.load_export_folder(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["file_name"], r["line_no"], r["fixture_id"], r["btts_yes"]) for r in rows) == [
        (name, k + 2, first + k, k)
        for name, first in (("a b+c/day.csv", 1), ("ä/day.csv", 1000)) for k in range(500)]
    assert {r["source_file_name"] for r in rows} == {"day.csv"}
