"""Corpus jobs: one ``(spark, root) -> DataFrame`` function per operator.

``root`` holds the tables ``documents``, ``labels``, ``pages`` and
``benchmark`` as Parquet datasets.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturelens.llm import (decontamination, line_dedup, main_text, mixing, quality_model,
                             quality_rules, repeated_passages, sharding, similar_sets, token_counts,
                             token_records)
from fixturelens.llm.tables import read_table
from fixturelens.session import new_scratch_path


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Component of near-duplicate documents that each document belongs to."""
    return similar_sets.similar_documents(spark, read_table(spark, root, "documents")).select(
        "doc_id", "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the items."""
    return decontamination.leaked_items(
        spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    ).drop("row_key")


def repeated_lines_dropped(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses to line deduplication, and a digest of the rest."""
    docs = read_table(spark, root, "documents")
    kept = line_dedup.apply_keep_bitmaps(docs, line_dedup.line_keep_bitmaps(spark, docs))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text counts and the rules' verdict for each document."""
    return quality_rules.judge_documents(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """24 contiguous shards of nearly equal size."""
    placed = sharding.shard_documents(spark, read_table(spark, root, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"),
                         F.col("shard").cast("int").alias("shard"), "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Place of each document in a corpus mixed from its sources."""
    return mixing.mix_sources(spark, read_table(spark, root, "documents")).drop("position")


def document_token_records(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token records and describe what the files hold."""
    folder = new_scratch_path(spark, "token-records")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_records.write_token_records(
        spark, read_table(spark, root, "documents"), folder, tokenizer, end_id=2)
    return token_records.read_token_records(spark, folder, files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def trusted_text_likeness(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of each document under a model of the ones labelled good."""
    trusted = read_table(spark, root, "labels").where("quality = 1 and toxic = 0")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return quality_model.classify_documents(
        spark, read_table(spark, root, "documents"), trusted, tokenizer)


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Article text of each web page."""
    return main_text.extract_main_text(read_table(spark, root, "pages"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and tokens of each document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.documents_token_counts(read_table(spark, root, "documents"), model)


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document loses to passages of earlier ones, and a digest of the rest."""
    kept = repeated_passages.remove_repeated_passages(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
