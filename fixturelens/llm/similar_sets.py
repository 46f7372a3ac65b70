"""Exact join of texts whose word-shingle sets are similar (set Jaccard).

The join works on distinct sets.  Shingles are ordered from rare to common by
counts over the whole corpus, and every set is indexed under the first
shingles of that order: two sets with the wanted similarity share at least one
of them.  Each index entry holds the set's size and the shingle's position, so
whole stretches of an index list are passed over when sizes or positions rule
out a match.

Relations between sets save the rest.  The head of a list, the set with the
shingle at the earliest position, is the one the others differ from least.  A
set first compares itself with the head it meets most often and, once linked,
takes over that head's answers: its component.  Only lists that still hold
more than one component are read again, and there every remaining pair is
checked.  So no link that could join two components is missed, while the pairs
within a large group of near copies are never made.

Sets and shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fixturelens.llm.components import connected_components
from fixturelens.llm.tables import stored
from fixturelens.llm.text import mixed, portions, shingle_sets

# Shingles are counted in this many cells, whatever the size of the corpus.
COUNT_CELLS = 1 << 22
CELLS_PER_ROW = 1 << 14
# Longer index lists are spread over several blocks while they are built.
LIST_BLOCK = 1000

SUMMARY = "doc_id long, row_key long, n_shingles long, set_id long, cell_row int, counts binary"
ENTRY = "shingle long, block int, spread boolean, set_id long, size int, position int"


def similar_documents(spark: SparkSession, docs: DataFrame, words: int = 5,
                      percent: int = 75) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles are similar.

    Two documents link when their shared shingles make up at least ``percent``
    of all shingles of both.  A text with fewer words is one shingle; a text
    that is null or has no words links with nothing.

    Returns one row per row of ``docs`` (doc_id, text and any other columns):

    * ``doc_id``, ``n_shingles``: the size of the text's set;
    * ``component_id``: the smallest doc_id that links reach, itself included
      (null only where all of them are null);
    * ``component``: the same component as a key that is never null for texts
      with words, and ``row_key``, a hash of doc_id and text, which tell rows
      with null or repeated ids apart.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.xxhash64("doc_id", "text").alias("row_key"))
    summaries = stored(spark, docs.mapInArrow(_summaries(words), SUMMARY), "set-summaries")
    rows = summaries.where("cell_row is null").drop("cell_row", "counts")
    lists = _index(spark, docs, _corpus_counts(summaries), words, percent)
    sets = stored(spark, _sets(docs, rows, lists, words), "sets")

    links = stored(spark, _linked(_closest_heads(lists, percent), sets, percent), "set-links")
    roots = connected_components(spark, links)
    rest = stored(spark, _linked(_open_pairs(spark, lists, roots, percent), sets, percent),
                  "set-links")
    roots = connected_components(spark, links.unionAll(rest))

    found = (rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
             .join(roots.toDF("set_id", "root"), "set_id", "left")
             .select("set_id", F.coalesce("root", "set_id").alias("component"), "least"))
    least = found.groupBy("component").agg(F.min("least").alias("component_id"))
    found = stored(spark, found.join(least, "component").drop("least"), "set-components")
    return rows.join(found, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
            F.col("doc_id")).alias("component_id"), "component", "row_key")


def set_id(shingles: np.ndarray) -> int:
    """Identifier of a shingle set (0: no shingles)."""
    if not len(shingles):
        return 0
    total = mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True, dtype=np.uint64)
    return int(mixed(total + np.uint64(len(shingles))).view(np.int64)[0]) or 1


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(65 - COUNT_CELLS.bit_length())).astype(np.int64)


def _summaries(words: int):
    """Per text its set's size and id; per task the shingle counts of its sets."""
    names = [f.split()[0] for f in SUMMARY.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0}
        counts = np.zeros(COUNT_CELLS, np.uint32)
        for part in portions(batches, "text"):
            sizes, ids, new = [], [], []
            for shingles in shingle_sets(part.column("text"), words):
                sizes.append(len(shingles))
                ids.append(set_id(shingles))
                if ids[-1] not in seen:
                    seen.add(ids[-1])
                    new.append(_cells(shingles))
            if new:
                np.add.at(counts, np.concatenate(new), np.uint32(1))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("row_key"), pa.array(sizes, pa.int64()),
                 pa.array(ids, pa.int64()), pa.nulls(len(ids), pa.int32()),
                 pa.nulls(len(ids), pa.binary())], names)
        blocks = counts.reshape(-1, CELLS_PER_ROW)
        used = np.flatnonzero(blocks.any(axis=1))
        nothing = pa.nulls(len(used), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [nothing, nothing, nothing, nothing, pa.array(used, pa.int32()),
             pa.array([blocks[k].tobytes() for k in used], pa.binary())], names)
    return run


def _added_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for row, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            added = np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
            totals[row] = totals[row] + added if row in totals else added
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(totals), pa.int32()),
         pa.array([zlib.compress(c.tobytes(), 1) for c in totals.values()], pa.binary())], ["cell_row", "counts"])


def _corpus_counts(summaries: DataFrame) -> np.ndarray:
    """About how many sets hold a shingle of each cell: a table of fixed size."""
    rows = (summaries.where("cell_row is not null").select("cell_row", "counts")
            .repartition("cell_row").mapInArrow(_added_counts, "cell_row int, counts binary"))
    counts = np.zeros(COUNT_CELLS, np.float32)
    for row in rows.toLocalIterator():  # at most COUNT_CELLS / CELLS_PER_ROW rows
        at = row["cell_row"] * CELLS_PER_ROW
        counts[at:at + CELLS_PER_ROW] = np.frombuffer(zlib.decompress(row["counts"]), np.int64)
    return counts


def _index_entries(words: int, percent: int, shared_counts, usual: int):
    """Per distinct set of a task, the index entries of its first shingles."""
    names = [f.split()[0] for f in ENTRY.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared_counts.value
        seen = {0}
        for part in portions(batches, "text"):
            out = []
            for shingles in shingle_sets(part.column("text"), words):
                key = set_id(shingles)
                if key in seen:
                    continue
                seen.add(key)
                size = len(shingles)
                first = size - -(-size * percent // 100) + 1
                common = counts[_cells(shingles)]
                order = np.argsort(common, kind="stable")[:first]
                blocks = 1 + np.maximum(common[order].astype(np.int64) - usual, 0) // LIST_BLOCK
                out.append((shingles[order].view(np.int64), (key % blocks).astype(np.int32),
                            blocks > 1, np.full(first, key), np.full(first, size, np.int32),
                            np.arange(first, dtype=np.int32)))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*out)], names)
    return run


def _index(spark: SparkSession, docs: DataFrame, counts: np.ndarray, words: int,
           percent: int) -> DataFrame:
    """The index entries of shingles under which more than one set is indexed."""
    shared = spark.sparkContext.broadcast(counts)
    entries = docs.select("text").mapInArrow(
        _index_entries(words, percent, shared, int(counts.mean())), ENTRY)
    block = Window.partitionBy("shingle", "block").orderBy("set_id")
    listed = (entries.withColumn("before", F.lag("set_id").over(block))
              .withColumn("after", F.lead("set_id").over(block))
              .where("spread or before != set_id or after != set_id"))
    return stored(spark, listed.select("shingle", "set_id", "size", "position"), "index")


def _sets(docs: DataFrame, rows: DataFrame, lists: DataFrame, words: int) -> DataFrame:
    """(set_id, shingles) of every indexed set, made again from one of its texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "text"):
            found = list(shingle_sets(part.column("text"), words))
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_id(s) for s in found], pa.int64()),
                 pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))],
                ["set_id", "shingles"])
    chosen = (rows.groupBy("set_id").agg(F.min("row_key").alias("row_key"))
              .join(lists.select("set_id").distinct(), "set_id", "left_semi"))
    return docs.join(chosen, "row_key", "left_semi").select("text").mapInArrow(
        run, "set_id long, shingles array<long>")


def _may_match(x: str, y: str, percent: int) -> str:
    """Can sets x and y be similar if this shingle is the first that they share?

    From it on, the shorter rest bounds what they have in common.
    """
    return (f"{percent} * greatest({x}.size, {y}.size) <= 100L * least({x}.size, {y}.size) and "
            f"{percent}L * ({x}.size + {y}.size) <= "
            f"{100 + percent}L * least({x}.size - {x}.position, {y}.size - {y}.position)")


def _closest_heads(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b): per set, the head that it meets in most lists."""
    heads = lists.groupBy("shingle").agg(
        F.min(F.struct("position", "set_id", "size")).alias("h"))
    met = (lists.alias("x").join(heads, "shingle").where("set_id != h.set_id")
           .where(_may_match("x", "h", percent))
           .groupBy(F.col("set_id").alias("a"), F.col("h.set_id").alias("b")).count())
    return met.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))


def _open_pairs(spark: SparkSession, lists: DataFrame, roots: DataFrame,
                percent: int) -> DataFrame:
    """Pairs (a, b) that share a list and may match, but lie in different components.

    One side of such a pair is always outside its list's largest component, so
    only those entries look through the list.
    """
    owned = stored(spark, lists.join(roots.toDF("set_id", "root"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")), "index")
    main = (owned.groupBy("shingle", "root").count().groupBy("shingle")
            .agg(F.max_by("root", F.struct("count", "root")).alias("main"),
                 F.count("*").alias("roots")).where("roots > 1"))
    mixed_lists = stored(spark, owned.join(main, "shingle").drop("roots"), "index")
    outside = mixed_lists.where("root != main")
    return (outside.alias("x").join(mixed_lists.alias("y"), F.expr(
        "x.shingle = y.shingle and x.root != y.root and " + _may_match("x", "y", percent)))
        .select(F.expr("least(x.set_id, y.set_id) as a"),
                F.expr("greatest(x.set_id, y.set_id) as b")).distinct())


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets have the wanted similarity."""
    return (pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
            .select("a", "b", F.size("of_a").alias("n"), F.size("of_b").alias("m"),
                    F.size(F.array_intersect("of_a", "of_b")).cast("long").alias("both"))
            .where(f"100 * both >= {percent} * (n + m - both)").select("a", "b"))
