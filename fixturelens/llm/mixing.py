"""Interleave sources so that every stretch of the corpus has the target mix.

Each source is cut into blocks of equal text volume.  Block k of a source with
share w may start no earlier than slot k / w and must be placed by slot
(k + 1) / w; serving the earliest deadline first meets all of them, so at
every slot each source has had its share to within one block, however long the
corpus is.

When a source has had all its text, the others go on in their own proportions:
every document is placed exactly once.
"""

from __future__ import annotations

import heapq
from array import array
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturelens.llm.tables import with_totals_before

BLOCK_BYTES = 1 << 16
# Blocks of a corpus at most, besides one more for each source: larger corpora have
# larger blocks, so that the schedule stays at 8 bytes times this.
MOST_BLOCKS = 1 << 21
# The schedule is joined in pieces of so many blocks of a source.
PIECE_BLOCKS = 1024


def mix_sources(spark: SparkSession, docs: DataFrame, weights: dict[str, float] | None = None,
                block_bytes: int = BLOCK_BYTES, position: Column | None = None) -> DataFrame:
    """Place each row of ``docs`` (doc_id, text, source) in the mixed order.

    ``weights`` are target shares by source; without them a source's share goes
    with the square root of its text volume.  Sources without a weight, a null
    source too, share the mean weight between them.  Within a source, rows keep
    the order of ``position`` (default: doc_id, null first).  A row's volume is
    the UTF-8 length of its text and one byte.  Blocks have ``block_bytes``, or
    more where the corpus would otherwise have over ``MOST_BLOCKS`` of them.

    Returns one row per row: doc_id, source, position, volume, ``slot`` (the
    block's place in the schedule) and ``volume_before`` within the source.
    Sorting by (slot, source, volume_before) gives the mixed corpus.
    """
    named = F.col("source").isin(list(weights)) if weights else F.col("source").isNotNull()
    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        F.struct((F.col("doc_id") if position is None else position).alias("at")).alias("position"),
        F.when(named, F.concat(F.lit("="), "source")).otherwise("").alias("stream"),
        (F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + 1)
        .cast("long").alias("volume"))
    ordered = with_totals_before(spark, rows, ["stream", "position"], {"volume": "volume_before"})
    streams = ordered.groupBy("stream").agg(
        F.min("volume_before").alias("base"), F.sum("volume").alias("total")).collect()
    if not streams:
        return ordered.select("doc_id", "source", F.col("position.at").alias("position"), "volume",
                              F.lit(0).cast("long").alias("slot"), "volume_before")
    share = {r["stream"]: r["total"] ** 0.5 for r in streams}
    if weights:
        rest = sum(weights.values()) / len(weights)
        share = {s: weights[s[1:]] if s else rest for s in share}
    block_bytes = max(block_bytes, -(-sum(r["total"] for r in streams) // MOST_BLOCKS))
    blocks = {r["stream"]: -(-r["total"] // block_bytes) for r in streams}
    base = {r["stream"]: r["base"] for r in streams}
    plan = spark.createDataFrame(
        [(s, k // PIECE_BLOCKS, places[k:k + PIECE_BLOCKS].tolist())
         for s, places in schedule(share, blocks).items() for k in range(0, len(places), PIECE_BLOCKS)],
        "stream string, piece long, places array<long>")
    bases = spark.createDataFrame([*base.items()], "stream string, base long")
    return (ordered.join(F.broadcast(bases), "stream")
            .withColumn("block", F.expr(f"(volume_before - base) div {block_bytes}"))
            .withColumn("piece", F.expr(f"block div {PIECE_BLOCKS}"))
            .join(F.broadcast(plan), ["stream", "piece"])  # 8 bytes a block, no corpus rows
            .select("doc_id", "source", F.col("position.at").alias("position"), "volume",
                    F.expr(f"places[cast(block % {PIECE_BLOCKS} as int)]").alias("slot"),
                    (F.col("volume_before") - F.col("base")).alias("volume_before")))


def schedule(share: dict[str, float], blocks: dict[str, int]) -> dict[str, array]:
    """The slots of each source's blocks, in order.

    Releases and deadlines are in units in which a source gets ``share`` blocks;
    a slot takes the longer the fewer sources have text left.  A source without
    a share comes after the others.
    """
    least = max(share.values(), default=0) * 1e-12 or 1.0
    share = {s: max(share[s], least) for s in blocks if blocks[s]}
    ends = sorted((blocks[s] / w, s) for s, w in share.items())
    rates = [*accumulate(share[s] for _, s in reversed(ends))][::-1]
    waiting = [(0.0, s) for s in sorted(share)]  # release, source
    ready: list[tuple[float, str]] = []  # deadline, source
    places = {s: array("q") for s in share}
    time, ended = 0.0, 0
    for slot in range(sum(blocks.values())):
        left = 1.0  # of this slot
        while ended < len(ends) and (ends[ended][0] - time) * rates[ended] <= left:
            left -= (ends[ended][0] - time) * rates[ended]
            time = ends[ended][0]
            ended += 1
        if ended < len(ends):
            time += left / rates[ended]
        while waiting and (waiting[0][0] < time or not ready):
            _, s = heapq.heappop(waiting)
            heapq.heappush(ready, ((len(places[s]) + 1) / share[s], s))
        _, s = heapq.heappop(ready)
        places[s].append(slot)
        if len(places[s]) < blocks[s]:
            heapq.heappush(waiting, (len(places[s]) / share[s], s))
    return places
