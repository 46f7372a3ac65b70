"""Spark session settings and the shared scratch folder.

Jobs write intermediate tables (the evaluation set, merge staging) below the
folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that
folder must be shared storage; only a local-mode session without the setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC rendering of load times, adaptive
# execution (runtime broadcast of small aggregated sides, skew-join splits,
# partition coalescing) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str = "local[*]", app_name: str = "fixturelens",
                  shuffle_partitions: int = 8,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """Folder for tables a job writes for itself.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set, a local-mode session gets a new temporary folder, which is
    also registered as its checkpoint folder; any other session must be
    configured with a shared folder.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="fixturelens-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the scratch root."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created (via the Hadoop file system).

    Only for folders obtained from ``new_scratch_path`` in the same run.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.delete(jvm_path, True)


# Tables written once per application: (application id, key) -> path.  The
# lock makes concurrent callers (report jobs run from threads) wait for one
# writer instead of writing the same table twice.
_WRITTEN: dict[tuple[str, str], str] = {}
_WRITTEN_LOCK = threading.RLock()


def written_once(spark: SparkSession, key: str, name: str,
                 write: Callable[[str], None]) -> DataFrame:
    """Read a table that ``write(path)`` produces once per application.

    The first call for ``key`` writes the table below the scratch root;
    later calls read it back.  Reading a written table also cuts the lineage
    (and the plan) back to the sources it came from.
    """
    cache_key = (spark.sparkContext.applicationId, key)
    with _WRITTEN_LOCK:
        path = _WRITTEN.get(cache_key)
        if path is None:
            path = new_scratch_path(spark, name)
            write(path)
            _WRITTEN[cache_key] = path
    return spark.read.parquet(path)


def source_version(spark: SparkSession, path: str) -> str:
    """``path`` with its size, number of files and time of change.

    Part of the key of tables built from a source, so that rows appended to
    the source in the same session are seen.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    held = fs.getContentSummary(jvm_path)
    changed = fs.getFileStatus(jvm_path).getModificationTime()
    return f"{path}:{held.getLength()}:{held.getFileCount()}:{changed}"


def forget_written(spark: SparkSession, key: str) -> None:
    """Make the next ``written_once`` call for ``key`` write a new table."""
    _WRITTEN.pop((spark.sparkContext.applicationId, key), None)


def written_path(spark: SparkSession, key: str) -> str | None:
    """Path of the table ``written_once`` wrote for ``key`` in this application."""
    with _WRITTEN_LOCK:
        return _WRITTEN.get((spark.sparkContext.applicationId, key))
