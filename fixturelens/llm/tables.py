"""Corpus tables, stored intermediate results and running totals."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixturelens.session import new_scratch_path
from fixturelens.sources.tables import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A corpus table such as ``documents``, ``pages`` or ``benchmark``."""
    return spark.read.parquet(table_path(root, name))


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared scratch folder and read it back.

    Cuts the lineage: a lost executor costs only the tasks that follow.
    """
    path = new_scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _totals(columns: list[str], names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = [0] * len(columns)
        for batch in batches:
            for k, (column, name) in enumerate(zip(columns, names)):
                values = batch.column(batch.schema.get_field_index(column))
                totals = np.cumsum(values.to_numpy(zero_copy_only=False), dtype=np.int64)
                before = totals - values.to_numpy(zero_copy_only=False) + carry[k]
                carry[k] += int(totals[-1]) if len(totals) else 0
                batch = batch.append_column(name, pa.array(before, pa.int64()))
            yield batch
    return run


def with_totals_before(spark: SparkSession, df: DataFrame, order: list[str],
                       totals: dict[str, str]) -> DataFrame:
    """Add, per row, the sum of a column over all rows that sort before it.

    ``totals`` maps each non-null integer column to the name of its running
    sum.  Rows are range-partitioned and sorted by ``order``, summed within
    their partition, and shifted by the sums of the partitions before; only
    one row per partition meets in one place.  The result is stored.
    """
    names = list(totals.values())
    schema = T.StructType(df.schema.fields + [T.StructField(n, T.LongType()) for n in names])
    keys = [F.col(c).asc_nulls_first() for c in order]
    local = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
             .mapInArrow(_totals(list(totals), names), schema)
             .withColumn("part_", F.spark_partition_id()))
    local = stored(spark, local, "running-totals")
    ends = local.groupBy("part_").agg(
        *[F.max(F.col(n) + F.col(c)).alias(n) for c, n in totals.items()])
    sums, shifts = [0] * len(names), []
    for row in sorted(ends.collect()):  # one row per partition
        shifts.append((row["part_"], *sums))
        sums = [s + row[n] for s, n in zip(sums, names)]
    shift = spark.createDataFrame(
        shifts, "part_ int, " + ", ".join(f"shift_{n} bigint" for n in names))
    shifted = local.join(F.broadcast(shift), "part_")
    return shifted.select(
        *df.columns, *[(F.col(n) + F.col(f"shift_{n}")).alias(n) for n in names])
