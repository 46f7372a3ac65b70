"""Cut an ordered corpus into shards whose largest is as small as possible.

Documents with equal texts form a group that no cut divides.  Groups keep the
order of their first document, shards are contiguous, and the capacity is the
smallest for which filling one shard after the other needs no more than the
given number of shards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturelens.llm.tables import stored, with_totals_before

# Group ends that one step of the capacity search brings to the driver.
SEARCH_CELLS = 50_000
# Every document costs this many bytes besides its text.
RECORD_BYTES = 8


def shard_documents(spark: SparkSession, docs: DataFrame, shards: int = 24,
                    position: Column | None = None) -> DataFrame:
    """Assign each row of ``docs`` (doc_id, text) to a shard and a slot in it.

    ``position`` orders the documents (default: by doc_id, null first).  A
    document's size is the UTF-8 length of its text plus ``RECORD_BYTES``; a
    null text counts as an empty one.  Returns one row per row: doc_id,
    position, size, text_crc32, shard (from 0) and slot (from 0, gapless
    within the shard).  Shards may stay empty if a few groups hold most of it.
    """
    text = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.struct((F.col("doc_id") if position is None else position).alias("at")).alias("position"),
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("same_text"),
        F.lit(1).alias("one"))
    rows = stored(spark, rows, "sizes")
    first = rows.groupBy("same_text").agg(F.min("position").alias("group_position"))
    ordered = with_totals_before(
        spark, rows.join(first, "same_text"), ["group_position", "same_text", "position"],
        {"size": "bytes_before", "one": "rows_before"})
    ends = stored(spark, ordered.groupBy("same_text").agg(
        (F.min("bytes_before") + F.sum("size")).alias("end")).select("end"), "group-ends")
    cuts = even_cuts(ends, shards)
    placed = ordered.withColumn("shard", sum(
        ((F.col("bytes_before") >= cut).cast("int") for cut in cuts), F.lit(0)))
    base = placed.groupBy("shard").agg(F.min("rows_before").alias("base"))  # a row per shard
    return placed.join(F.broadcast(base), "shard").select(
        "doc_id", F.col("position.at").alias("position"), "size", "text_crc32", "shard",
        (F.col("rows_before") - F.col("base")).alias("slot"))


def _filled(ends: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Where the shards end when each takes all that fits in ``capacity``."""
    cuts = [0]
    for _ in range(shards):
        at = np.searchsorted(ends, cuts[-1] + capacity, side="right") - 1
        cuts.append(max(cuts[-1], int(ends[at]) if at >= 0 else 0))
    return cuts[1:]


def _least_capacity(ends: np.ndarray, shards: int) -> int:
    total = int(ends[-1])
    low, high = -(-total // shards), total
    while low < high:
        middle = (low + high) // 2
        if _filled(ends, middle, shards)[-1] == total:
            high = middle
        else:
            low = middle + 1
    return low


def even_cuts(groups: DataFrame, shards: int, cells: int = SEARCH_CELLS) -> list[int]:
    """The ``shards - 1`` inner cuts, from a table with each group's ``end``.

    The search starts from the last group end in each of ``cells`` equal
    stretches.  The capacity found that way is too large by less than one
    stretch, which leaves narrow windows for the true cuts; these are divided
    anew until every group end in them is known.
    """
    total = groups.agg(F.max("end")).first()[0]
    if total is None:
        return []
    windows, known, step = [(0, total)], np.zeros(0, np.int64), total
    while True:
        step = max(1, min(step // 8, -(-sum(b - a for a, b in windows) // cells)))
        inside = " or ".join(f"end between {a} and {b}" for a, b in windows)
        found = groups.where(inside).groupBy(F.expr(f"(end - 1) div {step}").alias("cell")).agg(
            F.max("end").alias("end"), F.min("end").alias("least")).collect()
        known = np.union1d(known, [total, *(r["end"] for r in found)]).astype(np.int64)
        capacity = _least_capacity(known, shards)
        if all(r["end"] == r["least"] for r in found):
            break
        low = _filled(known, capacity - step, shards)
        high = _filled(known, capacity + step, shards)
        windows = []
        for a, b in zip(low, high):
            if windows and a <= windows[-1][1]:
                windows[-1] = (windows[-1][0], max(b, windows[-1][1]))
            else:
                windows.append((a, b))
    return _level(known, capacity, shards)


def _level(ends: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Cuts within ``capacity`` that leave the shards as even as they can be.

    A group larger than the others' fair share sets the capacity; filling every
    shard up to it would leave the last ones empty.
    """
    total = int(ends[-1])
    earliest = [total]  # before which the remaining shards can't hold the rest
    for _ in range(shards - 1):
        at = np.searchsorted(ends, earliest[-1] - capacity)
        earliest.append(int(ends[at]) if earliest[-1] > capacity else 0)
    cuts, start = [], 0
    for left, low in zip(range(shards, 1, -1), earliest[:0:-1]):
        wanted = start + (total - start) / left
        near = ends[max(0, np.searchsorted(ends, wanted) - 1):][:2]
        cut = int(min(near, key=lambda end: abs(end - wanted)))
        limit = int(ends[np.searchsorted(ends, start + capacity, side="right") - 1])
        start = max(start, min(max(cut, low), limit))
        cuts.append(start)
    return cuts
