"""Drop lines that many documents repeat, keeping them in one document.

Lines are compared by a 64-bit hash of their key.  For each hash, documents
are counted and the last one found by sorting on (hash, document); only short
summaries of a line's documents take part, so a line that stands in a third of
the corpus costs no more than any other.  What comes out are bitmaps of the
lines to keep; the texts themselves are only read again to apply them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fixturelens.llm.tables import stored

# A line's documents are summarised in this many parts before they meet.
SUMMARY_PARTS = 64

_BLANKS = r"' \t\n\u000b\u000c\r'"  # SQL strings have no \f
_KEY = (f"translate(btrim(line, {_BLANKS}), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', "
        "'abcdefghijklmnopqrstuvwxyz')")


def _with_lines(docs: DataFrame) -> DataFrame:
    """doc_id, a hash of doc_id and text, and the text's lines (null: one empty line)."""
    return docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row_key"),
        F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n", -1).alias("lines"))


def line_keep_bitmaps(spark: SparkSession, docs: DataFrame, min_chars: int = 20,
                      min_docs: int = 3) -> DataFrame:
    """Which lines to drop from ``docs`` (doc_id, text and any others).

    A line's key is the line without blanks at its ends, A-Z in lower case.
    Keys of at least ``min_chars`` characters in at least ``min_docs``
    documents stay only in the largest doc_id that has them (null is the
    smallest).  Rows with the same doc_id count as one document.

    Returns, for rows that lose lines, ``row_key`` (a hash of doc_id and text),
    ``n_dropped`` and ``keep``: one (word, bits) for each 64 lines of which
    some go, with a bit set for every line that stays.
    """
    occurrences = stored(spark, _with_lines(docs).select(
        F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"), "row_key", F.posexplode(F.expr(
            f"transform(lines, line -> if(length({_KEY}) >= {min_chars}, xxhash64({_KEY}), null))"
        )).alias("position", "line")).where("line is not null"), "line-hashes")

    parts = (occurrences.select("line", "doc", F.expr(f"pmod(doc, {SUMMARY_PARTS})").alias("part"))
             .repartition("line", "part").distinct()
             .groupBy("line", "part").agg(F.max("doc").alias("doc"), F.count("*").alias("docs")))
    by_line = parts.repartitionByRange("line").sortWithinPartitions("line", F.desc("doc"))
    same_line = Window.partitionBy("line").orderBy(F.desc("doc"))
    repeated = by_line.select(
        "line", F.col("doc").alias("keeper"), F.row_number().over(same_line).alias("nth"),
        F.sum("docs").over(Window.partitionBy("line").orderBy(F.desc("doc")).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)).alias("docs"),
    ).where(f"nth = 1 and docs >= {min_docs}").select("line", "keeper")

    words = (occurrences.join(repeated, "line").where("doc != keeper")
             .groupBy("row_key", F.expr("position div 64").cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("dropped")))
    return words.groupBy("row_key").agg(
        F.sum(F.bit_count("dropped")).alias("n_dropped"),
        F.collect_list(F.struct("word", F.bitwise_not("dropped").alias("bits"))).alias("keep"))


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """doc_id, n_lines, n_dropped and the kept ``text`` of every row of ``docs``."""
    kept = ("filter(lines, (line, k) -> "
            "getbit(coalesce(bits[cast(k div 64 as int)], -1L), cast(k % 64 as int)) = 1)")
    return (_with_lines(docs).join(bitmaps, "row_key", "left")
            .withColumn("bits", F.map_from_entries("keep"))
            .select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
                    F.array_join(F.when(F.col("bits").isNull(), F.col("lines")).otherwise(
                        F.expr(kept)), "\n").alias("text")))
