"""Readers for the stored tables.

Every table is one Parquet dataset ``<root>/<name>.parquet``.  Reads use the
declared schemas so that a job never depends on footer inference and column
pruning / filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fixturelens.schema import (ENGINE_VERSIONS_SCHEMA, EXPORT_LINES_SCHEMA,
                                SNAPSHOT_SCHEMA)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The loaded snapshot history (``tracker_snapshots``)."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(
        table_path(root, "tracker_snapshots"))


def read_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw export files, one row per physical line (``export_lines``)."""
    return spark.read.schema(EXPORT_LINES_SCHEMA).parquet(
        table_path(root, "export_lines"))


def read_engine_versions(spark: SparkSession, root: str) -> DataFrame:
    """The prediction engine registry (``engine_versions``)."""
    return spark.read.schema(ENGINE_VERSIONS_SCHEMA).parquet(
        table_path(root, "engine_versions"))
