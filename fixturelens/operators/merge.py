"""Merge newly imported export rows into the stored tables.

* ``number_rows``       consecutive 1..N ranks by (received_at, file_name,
                        line_no) without sending a file to one task.
* ``deliveries``        which files arrived, by full path and time.
* ``new_snapshot_rows`` accepted export rows of deliveries not applied yet, with
                        surrogate ids continuing the history's.
* ``merge_history``     union with the history, then one row per
                        (fixture_id, tracking_date): the last one loaded.
* ``merge_into_unique_history`` the same for a history that is already
                        unique, re-deduplicating only the touched days.
* ``refresh_evaluation`` bring the one-row-per-fixture evaluation set up to
                        date from the new rows only.

A snapshot row holds only the last part of its file's path, so a history can't
tell which files it was made from.  Whoever merges keeps the applied deliveries
beside the history (the published tracker and the continuous import do) and
passes them on; merging the same files again then changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturelens.operators.evaluation import (EVALUATION_COLUMNS, KEY_COLUMNS,
                                              derive, with_league_groups)
from fixturelens.operators.snapshots import (id_sets, latest_per_fixture, marked,
                                             of_fixtures, unique_snapshots)
from fixturelens.schema import SNAPSHOT_COLUMNS

# Lines per numbering bucket: the largest group one task ranks by itself.
BUCKET_LINES = 1 << 16

# Order that numbers new rows: delivery time, then file, then line.
ARRIVAL_ORDER = ["received_at", "file_name"]


def number_rows(df: DataFrame, order: Sequence[str] = ARRIVAL_ORDER,
                line_col: str = "line_no", out: str = "row_number",
                bucket_lines: int = BUCKET_LINES) -> DataFrame:
    """Rank rows 1..N by (*order, line_col), as a distributed prefix sum.

    Lines are cut into buckets of ``bucket_lines`` consecutive line numbers.
    The per-bucket counts (one row per file and bucket) get a running total
    in a single small window; each row's rank is that offset plus its
    position within the bucket, so no task ranks more than one bucket and a
    very large file is spread over many tasks.
    """
    keys = [*order, "_bucket"]
    bucketed = df.withColumn("_bucket", F.floor(F.col(line_col) / F.lit(bucket_lines)))
    counts = bucketed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    within = Window.partitionBy(*keys).orderBy(line_col)
    return (bucketed.join(offsets, keys)
            .withColumn(out, F.col("_offset") + F.row_number().over(within))
            .drop("_bucket", "_offset"))


def deliveries(lines: DataFrame, arrived: str = "received_at") -> DataFrame:
    """(file_name, received_at) of every file in ``lines``.

    A file sent again at another time, or of the same name in another folder, is
    another delivery.
    """
    return lines.select("file_name", F.col(arrived).alias("received_at")).distinct()


def max_id(history: DataFrame) -> int:
    """Largest surrogate id of the history (0 when empty); one value."""
    value = history.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def new_snapshot_rows(history: DataFrame, classified: DataFrame,
                      base_id: int | None = None,
                      applied: DataFrame | None = None) -> DataFrame:
    """Accepted lines of deliveries not applied yet, as tracker rows with ids.

    ``classified`` is the output of ``sources.export.classify_lines``.  Each
    new row gets id = base_id + its rank by (received_at, file_name, line_no)
    among the new rows; base_id defaults to the history's largest id.
    ``applied`` has the ``deliveries`` merged before; by default there are none.
    """
    fresh = classified.filter(F.col("reject_reason").isNull())
    if "status" in classified.columns:
        fresh = fresh.filter(F.col("status") == "accepted")
    if applied is not None:
        fresh = fresh.join(applied.select("file_name", "received_at"),
                           ["file_name", "received_at"], "left_anti")
    base = max_id(history) if base_id is None else base_id
    numbered = number_rows(fresh)
    return numbered.withColumn("id", F.lit(base).cast("long") + F.col("row_number"))


def merge_history(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """History plus new rows, one row per (fixture_id, tracking_date)."""
    union = history.select(*SNAPSHOT_COLUMNS).unionByName(new_rows.select(*SNAPSHOT_COLUMNS))
    return unique_snapshots(union)


def merge_into_unique_history(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """``merge_history`` for a history already unique per (fixture_id, tracking_date).

    The unique key includes the tracking day, so only the days the new rows
    touch can change: their history rows and the new rows are deduplicated
    together, and every other row passes through without a shuffle.  A
    history written by ``write_history`` after a merge is unique; a history
    of unknown origin needs ``merge_history``.  The touched-day list holds at
    most one row per calendar day in the new rows, so it is broadcast.
    """
    days = F.broadcast(new_rows.select("tracking_date")
                       .filter(F.col("tracking_date").isNotNull()).distinct())
    rows = history.select(*SNAPSHOT_COLUMNS)
    touched = rows.join(days, "tracking_date", "left_semi").select(*SNAPSHOT_COLUMNS)
    untouched = rows.join(days, "tracking_date", "left_anti").select(*SNAPSHOT_COLUMNS)
    return untouched.unionByName(
        unique_snapshots(touched.unionByName(new_rows.select(*SNAPSHOT_COLUMNS))))


def write_history(history: DataFrame, path: str, mode: str = "errorifexists",
                  sort: bool = True) -> None:
    """Store a snapshot history as Parquet in tracker column order.

    Rows are sorted within each task by tracking day and fixture, so the
    row-group statistics let day-bounded reads (load checks, the next merge)
    skip the rest.  Without ``sort`` they keep their order: a whole history doesn't
    fit in the memory of its tasks, and one that grew day by day is in order
    already.  No partition folders: one folder per day times every
    writing task would leave millions of small files on a large history.
    """
    rows = history.select(*SNAPSHOT_COLUMNS)
    if sort:
        rows = rows.sortWithinPartitions("tracking_date", "fixture_id")
    rows.write.mode(mode).parquet(path)


# Evaluation columns kept per row; the folded group keys are recomputed
# whenever rows are combined.
ROW_COLUMNS = [c for c in EVALUATION_COLUMNS if c not in KEY_COLUMNS]


def _touched(new_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    new_latest = latest_per_fixture(new_rows.select(*SNAPSHOT_COLUMNS))
    return new_latest, new_latest.select(F.col("fixture_id").alias("_touched"))


def rerank_touched(evaluation: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Derived latest rows of the fixtures that have new rows.

    A touched fixture's stored row and its new rows compete under the
    latest-snapshot order.  Fixture ids are matched null-safely, so a null
    fixture id stays one group.
    """
    new_latest, touched = _touched(new_rows)
    stored = evaluation.select(*ROW_COLUMNS)
    old_touched = (stored.join(touched, stored["fixture_id"].eqNullSafe(touched["_touched"]),
                               "left_semi")
                   .withColumns({"league_name": F.col("loaded_league_name"),
                                 "country": F.col("loaded_country")})
                   .select(*SNAPSHOT_COLUMNS))
    winners = derive(latest_per_fixture(old_touched.unionByName(new_latest.drop(
        "evaluation_snapshot_rank"))))
    return winners.select(*ROW_COLUMNS)


def refreshed_rows(evaluation: DataFrame, new_rows: DataFrame) -> DataFrame:
    """One derived row per fixture after new rows, without display names.

    Fixtures without new rows keep their stored row; touched fixtures get
    ``rerank_touched``'s winner.  This equals the latest rows of the merged
    history, because the latest row of a fixture always survives the
    unique-snapshot rule.  Only rows of touched fixtures, or without a fixture
    id, are shuffled.
    """
    _, touched = _touched(new_rows)
    fixtures = id_sets(new_rows, "fixture_id")
    stored = evaluation.select(*ROW_COLUMNS)
    others = marked(stored, "fixture_id", fixtures).where(
        "not _held and fixture_id is not null").drop("_held")
    concerned = of_fixtures(stored, fixtures)
    kept = concerned.join(touched, concerned["fixture_id"].eqNullSafe(touched["_touched"]),
                          "left_anti")
    return others.unionByName(kept).unionByName(rerank_touched(concerned, new_rows))


def refresh_evaluation(evaluation: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Evaluation set after new rows, computed from the new rows only (lazy).

    The shown league and country spellings are recomputed over the result,
    since a new spelling can change a group's.  Jobs that store the result
    use ``build_evaluation(spark, refreshed_rows(...), path)`` instead, which
    evaluates the re-ranking once.
    """
    return with_league_groups(refreshed_rows(evaluation, new_rows))
