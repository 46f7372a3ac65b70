"""Row selection over the snapshot history.

Both operators keep the first row of a group under a descending order with a
``row_number() == 1`` filter.  Catalyst plans that as a WindowGroupLimit on
each map task before the shuffle and again after it, so a hot key (a fixture
re-imported many times, or the group of null fixture ids) is reduced to one
row per map task before it crosses the network.

A snapshot has 49 columns and the order needs four, so jobs over a whole stored
history use ``chosen_by_id``, which ranks those four and leaves the rest in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixturelens.schema import SNAPSHOT_COLUMNS
from fixturelens.session import new_scratch_path

# All that the selections below look at.
RANKED_COLUMNS = ["id", "fixture_id", "tracking_date", "imported_at"]

# Up to so many 64-bit sets of ids, about 40 bytes each in memory, are sent to every task.
BROADCAST_SETS = 4_000_000


def load_order() -> list[Column]:
    """Order of "the most recently loaded" row: latest import time, then largest id."""
    return [F.col("imported_at").desc_nulls_last(), F.col("id").desc_nulls_last()]


def latest_order() -> list[Column]:
    """Order of "the latest snapshot" of a fixture; nulls rank as earliest."""
    return [F.col("tracking_date").desc_nulls_last()] + load_order()


def first_per_group(df: DataFrame, keys: list[Column | str],
                    order: list[Column], rank_col: str = "_rank",
                    keep_rank: bool = False) -> DataFrame:
    """Keep the first row of each group under ``order``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    kept = ranked.filter(F.col(rank_col) == 1)
    return kept if keep_rank else kept.drop(rank_col)


def unique_snapshots(snapshots: DataFrame) -> DataFrame:
    """At most one row per (fixture_id, tracking_date): the last one loaded.

    Rows with a null fixture_id or tracking_date are all kept: their group
    key gets the row id, so each of them forms a group of its own in the same
    single window pass.
    """
    null_part = F.col("fixture_id").isNull() | F.col("tracking_date").isNull()
    solo = F.when(null_part, F.col("id"))
    kept = first_per_group(
        snapshots.withColumn("_solo", solo),
        ["fixture_id", "tracking_date", "_solo"], load_order())
    return kept.select(*snapshots.columns)


def latest_per_fixture(snapshots: DataFrame) -> DataFrame:
    """The latest snapshot per fixture_id (null fixture ids form one group).

    Latest means greatest tracking_date, then imported_at, then id; pending
    rows are not filtered first, so a later unsettled snapshot wins over an
    earlier settled one.  Adds ``evaluation_snapshot_rank`` (always 1).
    """
    return first_per_group(snapshots, ["fixture_id"], latest_order(),
                           rank_col="evaluation_snapshot_rank", keep_rank=True)


def _place(column: str) -> tuple[Column, Column, Column]:
    """The set of 64 neighbouring numbers that a value belongs to, its bit there, and that bit set."""
    low = F.col(column).bitwiseAND(F.lit(63)).cast("int")
    return F.shiftright(column, 6), low, F.call_function("shiftleft", F.lit(1).cast("long"), low)


def id_sets(rows: DataFrame, column: str) -> DataFrame:
    """The values of a long column, stored as 64-bit sets of neighbouring ones."""
    spark, (group, _, bit) = rows.sparkSession, _place(column)
    path = new_scratch_path(spark, "id-sets")
    (rows.where(F.col(column).isNotNull()).groupBy(group.alias("_group"))
     .agg(F.bit_or(bit).alias("_set")).write.parquet(path))
    sets = spark.read.schema("_group long, _set long").parquet(path)
    # Ids far apart can make too many sets to send around; rows are then shuffled to them.
    return F.broadcast(sets) if sets.count() <= BROADCAST_SETS else sets


def marked(df: DataFrame, column: str, sets: DataFrame) -> DataFrame:
    """``df`` with ``_held``: whether ``sets`` holds the value of ``column`` (never for nulls)."""
    group, low, _ = _place(column)
    held = F.coalesce(F.getbit("_set", low) == 1, F.lit(False))
    return df.join(sets, group == F.col("_group"), "left").select(*df.columns, held.alias("_held"))


def of_fixtures(df: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``df`` whose fixture is in ``sets``, and those without a fixture id."""
    return marked(df, "fixture_id", sets).where("_held or fixture_id is null").drop("_held")


def chosen_by_id(snapshots: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of a stored history that ``choose`` keeps, without shuffling whole rows.

    ``choose`` is ``unique_snapshots`` or ``latest_per_fixture``.  It gets the
    ranked columns only; the ids that it keeps then filter the history where it is
    read.  A history whose ids are missing or repeated is ranked by whole rows.
    """
    group, _, bit = _place("id")
    sizes = snapshots.groupBy(group.alias("_group")).agg(
        F.count("*").alias("rows"), F.bit_count(F.bit_or(bit)).alias("ids"))
    if not sizes.where("_group is null or rows > ids").isEmpty():
        return choose(snapshots)
    chosen = id_sets(choose(snapshots.select(*RANKED_COLUMNS)), "id")
    return marked(snapshots, "id", chosen).where("_held").drop("_held")


def latest_of_history(history: DataFrame) -> DataFrame:
    """``latest_per_fixture`` of a stored history."""
    return chosen_by_id(history, latest_per_fixture).withColumn("evaluation_snapshot_rank", F.lit(1))


def snapshot_columns(df: DataFrame) -> DataFrame:
    """Project a frame onto the tracker's columns in table order."""
    return df.select(*SNAPSHOT_COLUMNS)
