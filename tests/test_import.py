"""Export import, quarantine, merge and refresh against brute-force versions."""

from __future__ import annotations

import csv
import os
import re
import tempfile
from datetime import date, datetime
from decimal import Decimal, InvalidOperation

import duckdb
import pytest

from fixturelens import jobs
from fixturelens.operators import merge
from fixturelens.schema import EXPORT_RENAMES, SNAPSHOT_TYPES
from fixturelens.sources.tables import read_snapshots
from pyspark.sql import types as T
from support import scale_dir

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(scale_dir(s))]

INTEGER = re.compile(r"^[+-]?[0-9]+$")
JS_DATE = re.compile(r"^\s*[A-Za-z]{3},?\s+([A-Za-z]{3})\s+([0-9]{1,2})\s+([0-9]{4})(?![0-9])")
ISO_DATE = re.compile(r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})")


def parse_day(text):
    if text is None:
        return None
    try:
        m = JS_DATE.match(text)
        if m:
            return datetime.strptime(" ".join(m.groups()), "%b %d %Y").date()
        m = ISO_DATE.match(text)
        if m:
            return date.fromisoformat(m.group(1))
    except ValueError:
        return None
    return None


def parse_int(text, bits=32):
    if text is None or not INTEGER.match(text.strip()):
        return None
    value = int(text.strip())
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def brute_force_import(root):
    """Line-by-line import with Python's csv module: (accepted, rejected)."""
    con = duckdb.connect()
    lines = con.execute(
        f"SELECT line_id, file_name, line_no, line FROM "
        f"read_parquet('{root}/export_lines.parquet') ORDER BY file_name, line_no").fetchall()
    renames = {name: target for name, target in EXPORT_RENAMES.items()}
    headers = {}
    for _, file_name, line_no, line in lines:
        if line_no == 1:
            text = line[:-1] if line.endswith("\r") else line
            headers[file_name] = [renames.get(h.strip(), h.strip())
                                  for h in next(csv.reader([text]))]
    accepted, rejected = {}, {}
    for line_id, file_name, line_no, line in lines:
        text = line[:-1] if line.endswith("\r") else line
        if line_no == 1 or text.strip() == "":
            continue
        header = headers.get(file_name)
        fields = next(csv.reader([text])) if text else [""]
        if header is None or len(fields) != len(header):
            rejected[line_id] = "field_count"
            continue
        values = {h: (v if v != "" else None) for h, v in zip(header, fields)}
        fid, day = values.get("fixture_id"), values.get("tracking_date")
        if fid is None or day is None:
            rejected[line_id] = "missing_key"
            continue
        if parse_int(fid, 64) is None or parse_day(day) is None:
            rejected[line_id] = "bad_key"
            continue
        ints = [c for c, t in SNAPSHOT_TYPES.items() if isinstance(t, T.IntegerType)]
        if any(values.get(c) is not None and parse_int(values[c]) is None for c in ints):
            rejected[line_id] = "bad_number"
            continue
        pct = values.get("league_ranking_pct")
        try:
            pct = (Decimal(pct.replace("%", "").strip()).quantize(Decimal("0.01"))
                   if pct is not None else None)
        except InvalidOperation:
            pct = None
        accepted[line_id] = {
            "fixture_id": parse_int(fid, 64), "tracking_date": parse_day(day),
            "fixture_date": parse_day(values.get("fixture_date")),
            "league_ranking_pct": pct, "score_away": parse_int(values.get("score_away")),
            "btts_yes": parse_int(values.get("btts_yes")), "venue": values.get("venue"),
            "result": values.get("result"), "league_name": values.get("league_name")}
    return accepted, rejected


@pytest.mark.parametrize("scale", SCALES)
def test_import_matches_brute_force(spark, scale):
    root = scale_dir(scale)
    accepted, rejected = brute_force_import(root)
    got = {r["line_id"]: r for r in jobs.import_export_files(spark, root).collect()}
    assert set(got) == set(accepted)
    for line_id, want in accepted.items():
        row = got[line_id]
        for column, value in want.items():
            assert row[column] == value, (line_id, column, row[column], value)
    quarantine = {r["line_id"]: r["reason"]
                  for r in jobs.export_line_quarantine(spark, root).collect()}
    assert quarantine == rejected


@pytest.mark.parametrize("scale", SCALES)
def test_every_line_is_imported_quarantined_header_or_blank(spark, scale):
    root = scale_dir(scale)
    lines = spark.read.parquet(f"{root}/export_lines.parquet")
    total = lines.count()
    headers_and_blanks = lines.filter(
        "line_no = 1 OR trim(regexp_replace(line, '\\r$', '')) = ''").count()
    imported = jobs.import_export_files(spark, root).select("line_id")
    quarantined = jobs.export_line_quarantine(spark, root).select("line_id")
    both = imported.union(quarantined)
    assert both.count() == both.distinct().count()
    assert both.count() + headers_and_blanks == total


def brute_force_fields(line):
    """Fields by definition: a separator is a comma followed by an even
    number of quotes up to the end of the line; quoted fields are unquoted."""
    line = line[:-1] if line.endswith("\r") else line
    fields, start = [], 0
    for i, ch in enumerate(line):
        if ch == "," and line[i + 1:].count('"') % 2 == 0:
            fields.append(line[start:i])
            start = i + 1
    fields.append(line[start:])
    return [f[1:-1].replace('""', '"') if len(f) >= 2 and f[0] == f[-1] == '"' else f
            for f in fields]


def test_split_fields_matches_definition(spark):
    import random
    from fixturelens.sources.export import split_fields
    rng = random.Random(7)
    lines = ["", ",", ",,", '"', '""', '"a,b"', 'a,"b', '"a""b",c', 'x,\r', '"",""',
             'a,"b,c', '"a,"b"', ',"', '"a"b,c']
    for _ in range(3000):
        lines.append("".join(rng.choice('ab ,"\r') for _ in range(rng.randint(0, 25))))
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", split_fields(df["line"]).alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == brute_force_fields(line), line


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_by_file_matches_brute_force(spark, scale):
    root = scale_dir(scale)
    accepted, rejected = brute_force_import(root)
    files = dict(duckdb.connect().execute(
        f"SELECT line_id, file_name FROM read_parquet('{root}/export_lines.parquet')")
        .fetchall())
    want = {}
    for line_id in list(accepted) + list(rejected):
        counts = want.setdefault(files[line_id], {"data_lines": 0, "accepted": 0,
                                                  "rejected": 0})
        counts["data_lines"] += 1
        if line_id in accepted:
            counts["accepted"] += 1
        else:
            counts["rejected"] += 1
            counts[rejected[line_id]] = counts.get(rejected[line_id], 0) + 1
    got = {r["file_name"]: r.asDict() for r in jobs.export_quarantine_by_file(spark, root).collect()}
    assert set(got) == set(want)
    for name, counts in want.items():
        for key in ("data_lines", "accepted", "rejected", "field_count", "missing_key",
                    "bad_key", "bad_number"):
            assert got[name][key] == counts.get(key, 0), (name, key)


def test_batch_day_is_the_utc_day_in_any_session_time_zone(spark):
    from datetime import timezone
    from fixturelens.sources.export import utc_day
    from pyspark.sql import functions as F
    # 02:00 UTC is the previous day in New York; 20:00 UTC the next day in Tokyo.
    instants = [datetime(2026, 5, 23, 2, 0, tzinfo=timezone.utc),
                datetime(2026, 5, 23, 20, 0, tzinfo=timezone.utc)]
    df = spark.createDataFrame([(int(t.timestamp()),) for t in instants], "s long")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            days = [r[0] for r in df.select(utc_day(F.timestamp_seconds("s"))).collect()]
            assert days == ["20260523", "20260523"], tz
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("scale", SCALES)
def test_day_scoped_merge_equals_full_merge_on_a_unique_history(spark, scale):
    from fixturelens.operators.snapshots import unique_snapshots
    root = scale_dir(scale)
    folder = tempfile.mkdtemp(prefix="day-merge-", dir="/tmp")
    unique_snapshots(read_snapshots(spark, root)).write.parquet(f"{folder}/history")
    jobs.new_export_rows(spark, root).write.parquet(f"{folder}/new")
    history = spark.read.parquet(f"{folder}/history")
    new_rows = spark.read.parquet(f"{folder}/new")
    fast = merge.merge_into_unique_history(history, new_rows)
    full = merge.merge_history(read_snapshots(spark, root), new_rows)
    assert fast.count() == full.count()
    assert fast.exceptAll(full).count() == 0 and full.exceptAll(fast).count() == 0
    # Only the touched days and the new rows are shuffled by fixture.
    plan = fast._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(fixture_id") == 1
