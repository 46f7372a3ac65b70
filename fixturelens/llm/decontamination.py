"""Find benchmark items inside documents, by the shingles they consist of.

An item counts as leaked when a document holds at least a given share of its
distinct word shingles.  The search goes by MinHash sketches: for each item,
the lowest shingle hashes, just so many that a document with the wanted share
must hold one of them.  Items are partitioned by size; within a partition the
highest hash of any sketch bounds what a document has to look up, and documents
too short for a partition's items skip it.  Found pairs are then verified on
all shingles of both.  Items too short for a shingle are looked up among the
documents' runs of just so many words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturelens.llm.tables import stored

# Item shingles are broadcast up to this many rows of 24 bytes, else shuffled.
BROADCAST_ROWS = 500_000

_LETTERS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"


def _words(text: str) -> str:
    return rf"filter(split(translate({text}, {_LETTERS}), '[ \\t-\\r]+'), w -> w != '')"


def shingle_hashes(text: str, words: int) -> Column:
    """Hashes of the ``words``-word shingles of a text column, in text order.

    A text with fewer words is one shingle; one without words has none.
    """
    return F.expr(f"""transform(array({_words(text)}), w -> if(size(w) = 0, array(), transform(
        sequence(1, greatest(size(w) - {words - 1}, 1)), i -> xxhash64(slice(w, i, {words})))))[0]""")


def _maybe_broadcast(items: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(items) if rows <= BROADCAST_ROWS else items


def leaked_items(spark: SparkSession, docs: DataFrame, items: DataFrame, words: int = 5,
                 percent: int = 75) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds ``percent`` or more.

    ``docs`` has doc_id and text, ``items`` item_id and text; null and empty
    texts match nothing, and an item shorter than ``words`` words matches where all of
    it stands in a row.  Returns doc_id, row_key (a hash of doc_id and
    text, the same for equal rows), item_id, n_shingles (of the item) and
    n_found, once for each distinct pair.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.xxhash64("doc_id", "text").alias("row_key")).where("text is not null")
    items = items.select("item_id", F.xxhash64("item_id", "text").alias("item_key"),
                         F.expr(f"size({_words('text')})").alias("n_words"),
                         F.array_sort(F.array_distinct(shingle_hashes("text", words))).alias("hashes"))
    items = stored(spark, items.where("size(hashes) > 0").dropDuplicates(["item_key"]).select(
        "*", F.size("hashes").alias("n_shingles"),
        F.expr(f"size(hashes) - cast(ceil(size(hashes) * {percent} / 100) as int) + 1").alias("kept"),
        F.expr("cast(floor(log2(size(hashes))) as int)").alias("size_class")), "benchmark-items")
    short, items = items.where(f"n_words < {words}"), items.where(f"n_words >= {words}")
    sketches = items.select("size_class", "item_key", F.explode(
        F.expr("slice(hashes, 1, kept)")).alias("hash"))
    everything = items.select("item_key", F.explode("hashes").alias("hash"))
    n_sketch, n_all = sketches.count(), everything.count()

    # A size class: the shortest document that can match, and the highest hash to look up.
    classes = sketches.groupBy("size_class").agg(F.max("hash").alias("highest")).collect()
    bound = "greatest(" + ", ".join([f"{-(1 << 63) + 1}L"] * 2 + [
        f"if(size(hashes) >= {(1 << r['size_class']) * percent // 100}, {r['highest']}L, null)"
        for r in classes]) + ")"
    looked_up = docs.select("row_key", shingle_hashes("text", words).alias("hashes")).select(
        "row_key", F.explode(F.expr(f"transform(array({bound}), "
                                    "top -> filter(hashes, h -> h <= top))[0]")).alias("hash"))
    candidates = stored(spark, looked_up.join(_maybe_broadcast(
        sketches.select("hash", "item_key"), n_sketch), "hash").select(
            "row_key", "item_key").distinct(), "candidates")

    found = (docs.join(candidates.select("row_key").distinct(), "row_key", "left_semi")
             .select("doc_id", "row_key", F.explode(F.array_distinct(
                 shingle_hashes("text", words))).alias("hash"))
             .join(_maybe_broadcast(everything, n_all), "hash")
             .select("doc_id", "row_key", "item_key", "hash").distinct()
             .groupBy("doc_id", "row_key", "item_key").agg(F.count("*").alias("n_found"))
             .join(candidates, ["row_key", "item_key"], "left_semi"))
    found = found.join(_maybe_broadcast(items.select("item_key", "item_id", "n_shingles"), n_all),
                      "item_key").where(f"100 * n_found >= {percent} * n_shingles").select(
        "doc_id", "row_key", "item_id", F.col("n_shingles").cast("long").alias("n_shingles"), "n_found")
    n_short = {r["n_words"]: r["count"] for r in short.groupBy("n_words").count().collect()}
    for size, count in sorted(n_short.items()):
        runs = docs.select("doc_id", "row_key", F.explode(F.array_distinct(
            shingle_hashes("text", size))).alias("hash"))
        wanted = short.where(f"n_words = {size}").select("item_key", "item_id", F.col("hashes")[0].alias("hash"))
        found = found.unionAll(runs.join(_maybe_broadcast(wanted, count), "hash").distinct().select(
            "doc_id", "row_key", "item_id", F.lit(1).cast("long"), F.lit(1).cast("long")))
    return found
