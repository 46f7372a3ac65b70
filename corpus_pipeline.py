"""From raw documents to training shards, one stage after the other.

Each stage takes (spark, docs, root) and returns what the next one gets as
``docs``, written as Parquet in between.  All but the last return the columns
of documents.  The order of the mixed corpus is the order of its rows in the
written files, which the sharding stage keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fixturelens.llm import decontamination, mixing, quality_rules, sharding, similar_sets
from fixturelens.llm.tables import read_table, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
SHARDS = 24


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with the operators' key of equal rows."""
    return docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("row_key"))


def _placed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with each row's place in its files as ``place``; stored if it has none."""
    place = F.struct(F.element_at(F.split("_metadata.file_path", "/"), -1).alias("file"),
                     F.col("_metadata.row_index").alias("row")).alias("place")
    try:
        return docs.select(*COLUMNS, place)
    except AnalysisException:
        return stored(spark, docs.select(*COLUMNS), "documents").select(*COLUMNS, place)


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.judge_documents(docs, carry=tuple(COLUMNS)).where("kept").select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id."""
    found = similar_sets.similar_documents(spark, docs)
    group = F.coalesce(F.col("component"), F.col("row_key"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    chosen = found.groupBy(group.alias("group")).agg(first).select("first.row_key")
    return (_keyed(docs).join(chosen, "row_key", "left_semi")
            .dropDuplicates(["row_key"]).select(*COLUMNS))


def benchmark_free(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.leaked_items(spark, docs, read_table(spark, root, "benchmark"))
    return _keyed(docs).join(
        leaks.select("row_key").distinct(), "row_key", "left_anti").select(*COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, in an order that mixes the sources."""
    placed = _placed(spark, docs)
    plan = mixing.mix_sources(spark, placed, position=F.col("place")).select(
        F.col("position").alias("place"), "slot", F.col("volume_before").alias("before"))
    return placed.join(plan, "place").orderBy("slot", "source", "before").select(*COLUMNS)


def shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document with its shard and its slot in the shard."""
    placed = _placed(spark, docs)
    plan = sharding.shard_documents(spark, placed, SHARDS, position=F.col("place")).select(
        F.col("position").alias("place"), "shard", "slot")
    return placed.join(plan, "place").select(*COLUMNS, "shard", "slot")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_free),
    ("source mix", mixed_sources),
    ("shards", shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
