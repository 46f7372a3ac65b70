"""Read a folder of CSV export files as numbered lines.

Spark splits large files, so a line's number is its place within its split
plus the lines of the splits before it; no file has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fixturelens.session import new_scratch_path


def _path_within(spark: SparkSession, folder: str) -> Column:
    """A read file's path relative to ``folder``."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root)
    inside = root.toUri().getPath().rstrip("/") + "/"
    # Paths come percent-encoded, but with a plain plus sign.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return F.substring(path, F.instr(path, inside) + len(inside), F.length(path))


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the files in ``folder`` and its subfolders, as ``export_lines`` rows.

    ``file_name`` is the path relative to the folder, ``line_no`` counts from
    1, ``received_at`` is the time of this call and ``line_id`` is null.  The
    files are read once and their lines stored below the scratch folder.
    """
    path = new_scratch_path(spark, "export-folder")
    (spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
     .select(_path_within(spark, folder).alias("file_name"),
             F.col("_metadata.file_block_start").alias("split"),
             F.monotonically_increasing_id().alias("place"),
             F.col("value").alias("line"),
             F.current_timestamp().alias("received_at"))
     .write.parquet(path))
    lines = spark.read.parquet(path)
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = (lines.groupBy("file_name", "split")
              .agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    return lines.join(splits, ["file_name", "split"]).select(
        F.lit(None).cast("long").alias("line_id"), "file_name",
        (F.col("place") - F.col("first") + F.col("before") + 1).cast("int").alias("line_no"),
        "line", "received_at")
