"""Helpers shared by the tests: sessions, table folders and frame comparison."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = ["tracker_snapshots", "export_lines", "engine_versions"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the tables of ``root`` (UTC)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(root, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, date):
        return value.isoformat()
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "",
                  v if v is not None else 0) for v in row)


def compare(spark_df, names: list[str], rows: list[tuple], tol: float = 1e-6,
            ordered: bool = False) -> list[str]:
    """Differences between a Spark frame and expected rows (empty = equal)."""
    problems = []
    columns = spark_df.columns
    if [c.lower() for c in columns] != [n.lower() for n in names]:
        return [f"columns differ: {columns} vs {names}"]
    left = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    right = [tuple(_norm(v) for v in r) for r in rows]
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
    if not ordered:
        left, right = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    for a, b in zip(left, right):
        for name, x, y in zip(columns, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    same = x is None and y is None
                else:
                    same = math.isclose(float(x), float(y), abs_tol=tol)
            else:
                same = x == y
            if not same:
                problems.append(f"{name}: {x!r} vs {y!r} in {a}")
                break
        if len(problems) > 5:
            break
    return problems
