"""Continuous import of export files with Structured Streaming.

Export files land in a folder as Parquet files of ``export_lines`` rows, one
landed file per delivered export file.  A file-source stream picks them up
oldest first and ``foreachBatch`` applies each micro-batch:

1. drop the lines of deliveries applied before and record the others in
   ``applied/``, by full path and arrival time;
2. validate the lines (``sources.export.classify_lines``), once for the whole
   micro-batch, and write the rejected ones with their reason to ``quarantine/``;
3. number the accepted rows, continuing from the id high-water mark, and
   append them to ``deltas/`` (the history is never rewritten);
4. write per-batch load counts (as the daily import check) to ``counts/``;
5. re-rank only the fixtures the batch touched: their current evaluation
   row competes with their new rows, and the winners go to
   ``evaluation-delta/``;
6. commit: write the batch's ledger row.

With ``by_day`` each delivery day in a micro-batch is a batch of its own,
applied and committed in ascending order.

The evaluation set is a base table plus the deltas of the batches committed
after it: a fixture's current row is its row in the newest such delta, else
its base row.  When those deltas hold more than ``compact_ratio`` times the
base's rows, the batch folds them into a new base before it commits.  A
batch therefore costs work in proportion to its own rows plus one scan of
the current rows for its touched fixtures, never a rewrite of the whole set
(except for the occasional fold).

Batches are numbered by their commits.  Every output lives under a folder named
by that number and is written in overwrite mode, so a batch that failed before
its commit leaves only what the next attempt replaces.  Spark may hand out a
micro-batch again after it was committed; its deliveries are known then, and
nothing happens.  Readers only look at batches up to the last committed one.
Stream progress is kept in the checkpoint folder, so a restart resumes with the
files not yet applied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fixturelens.operators import evaluation as ev
from fixturelens.operators import merge
from fixturelens.operators.snapshots import (first_per_group, id_sets, latest_of_history,
                                             of_fixtures, unique_snapshots)
from fixturelens.plans.loads import daily_import_check
from fixturelens.schema import EXPORT_LINES_SCHEMA, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from fixturelens.session import path_exists
from fixturelens.sources import export

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("import_batch_id", T.StringType()),
    T.StructField("files", T.LongType()),
    T.StructField("accepted", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("last_id", T.LongType()),
    T.StructField("applied_to", T.StringType()),
    T.StructField("base_path", T.StringType()),
    T.StructField("base_batch", T.LongType()),
    T.StructField("base_rows", T.LongType()),
    T.StructField("delta_rows", T.LongType()),
])

APPLIED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

BATCH_FIELD = T.StructField("batch_id", T.LongType())

QUARANTINE_SCHEMA = ("line_id bigint, file_name string, line_no int, reason string, "
                     "batch_id bigint")

# Fold the evaluation deltas into a new base once they hold more rows than
# this share of the base.
COMPACT_RATIO = 0.25


@dataclass(frozen=True)
class ImportState:
    """Folders of one continuous import (all on shared storage).

    ``history`` is the snapshot table the import starts from; ``state`` holds
    the deltas, quarantine, counts, evaluation base and deltas, and the ledger.
    ``initial_evaluation`` may name an evaluation table already built from
    ``history`` (on shared storage); the import then starts from it instead
    of building its own.
    """

    history: str
    state: str
    initial_evaluation: str | None = None

    def path(self, *parts: str) -> str:
        return "/".join([self.state.rstrip("/"), *parts])


@dataclass(frozen=True)
class EvaluationView:
    """Which tables make up the evaluation set: a base and the batches after it."""

    base_path: str
    base_batch: int
    last_batch: int


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as error:  # a folder nothing was committed to yet
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return spark.createDataFrame([], schema)
        raise


def _history(spark: SparkSession, state: ImportState) -> DataFrame:
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(state.history)


def ledger(spark: SparkSession, state: ImportState) -> DataFrame:
    """Committed batches, one row each."""
    return _read_or_empty(spark, state.path("ledger"), LEDGER_SCHEMA)


def _last_commit(spark: SparkSession, state: ImportState) -> Row | None:
    return (ledger(spark, state).orderBy(F.col("batch_id").desc()).limit(1)
            .collect() or [None])[0]


def initial_base_path(state: ImportState) -> str:
    return state.initial_evaluation or state.path("evaluation-base", "initial")


def ensure_started(spark: SparkSession, state: ImportState) -> None:
    """Write the evaluation set of the starting history once."""
    if state.initial_evaluation is None and not path_exists(
            spark, initial_base_path(state) + "/_SUCCESS"):
        ev.build_evaluation(spark, ev.derive(latest_of_history(_history(spark, state))),
                            initial_base_path(state), mode="overwrite")


def committed_view(spark: SparkSession, state: ImportState,
                   last: Row | None = None) -> EvaluationView:
    """The evaluation tables as of the last committed batch."""
    last = _last_commit(spark, state) if last is None else last
    if last is None:
        return EvaluationView(initial_base_path(state), -1, -1)
    return EvaluationView(last["base_path"], last["base_batch"], last["batch_id"])


def _between(df: DataFrame, after: int, upto: int) -> DataFrame:
    """Rows of batches after ``after`` up to ``upto`` (a partition filter)."""
    return df.filter((F.col("batch_id") > after) & (F.col("batch_id") <= upto))


def current_rows(spark: SparkSession, state: ImportState,
                 view: EvaluationView, fixtures: DataFrame | None = None) -> DataFrame:
    """One evaluation row per fixture (without group keys) under ``view``.

    The newest delta row of a fixture wins over older deltas and the base.
    ``fixtures`` may hold the ``id_sets`` of the only fixtures that matter.
    """
    base = spark.read.parquet(view.base_path).select(*merge.ROW_COLUMNS)
    delta_schema = T.StructType(base.schema.fields + [BATCH_FIELD])
    deltas = _between(_read_or_empty(spark, state.path("evaluation-delta"), delta_schema),
                      view.base_batch, view.last_batch)
    if fixtures is not None:
        base, deltas = of_fixtures(base, fixtures), of_fixtures(deltas, fixtures)
    newest = first_per_group(deltas, ["fixture_id"], [F.col("batch_id").desc()])
    replaced = newest.select(F.col("fixture_id").alias("_replaced"))
    untouched = base.join(replaced, base["fixture_id"].eqNullSafe(replaced["_replaced"]),
                          "left_anti")
    return untouched.unionByName(newest.select(*merge.ROW_COLUMNS))


def current_evaluation(spark: SparkSession, state: ImportState) -> DataFrame:
    """The evaluation set as of the last committed batch."""
    return ev.with_league_groups(current_rows(spark, state, committed_view(spark, state)))


def applied_deliveries(spark: SparkSession, state: ImportState, last_batch: int) -> DataFrame:
    """(file_name, received_at) of every delivery applied up to ``last_batch``."""
    schema = T.StructType(APPLIED_SCHEMA.fields + [BATCH_FIELD])
    return _between(_read_or_empty(spark, state.path("applied"), schema),
                    -1, last_batch).select(*APPLIED_SCHEMA.fieldNames())


def quarantine(spark: SparkSession, state: ImportState) -> DataFrame:
    """Rejected lines of every committed batch, with their reason."""
    lines = _read_or_empty(spark, state.path("quarantine"), QUARANTINE_SCHEMA)
    return _between(lines, -1, committed_view(spark, state).last_batch).drop("batch_id")


def import_ledger(spark: SparkSession, state: ImportState) -> DataFrame:
    """What each delivery day brought to an import that runs ``by_day``.

    Per day: its files, the lines accepted and rejected, the largest snapshot id
    after it and all earlier days, and the evaluation it was applied to.  Files
    that arrived after their day was committed count in their own day.
    """
    days = ledger(spark, state).groupBy("import_batch_id").agg(
        F.sum("files").alias("files"), F.sum("accepted").alias("accepted_lines"),
        F.sum("rejected").alias("rejected_lines"),
        F.min(F.col("last_id") - F.col("accepted")).alias("before"),
        F.min_by("applied_to", "batch_id").alias("evaluation_base"))
    # One row per calendar day.
    so_far = Window.orderBy("import_batch_id")
    start = F.min("before").over(Window.partitionBy())
    return days.select(
        "import_batch_id", "files", "accepted_lines", "rejected_lines",
        (start + F.sum("accepted_lines").over(so_far)).alias("id_high_water"), "evaluation_base")


def loaded_rows(spark: SparkSession, state: ImportState) -> DataFrame:
    """Starting history plus the committed deltas, as loaded (not deduplicated)."""
    view = committed_view(spark, state)
    deltas = _between(
        _read_or_empty(spark, state.path("deltas"),
                       T.StructType(SNAPSHOT_SCHEMA.fields + [BATCH_FIELD])),
        -1, view.last_batch)
    return _history(spark, state).unionByName(deltas.select(*SNAPSHOT_COLUMNS))


def merged_history(spark: SparkSession, state: ImportState) -> DataFrame:
    """The snapshot history after every committed batch, one row per key."""
    return unique_snapshots(loaded_rows(spark, state))


def apply_batch(spark: SparkSession, state: ImportState, lines: DataFrame,
                compact_ratio: float = COMPACT_RATIO, by_day: bool = False) -> None:
    """Apply the deliveries in ``lines`` that are new (see the module docstring)."""
    last = _last_commit(spark, state)
    applied = applied_deliveries(spark, state, last["batch_id"] if last else -1)
    first = f"batch_id={last['batch_id'] + 1 if last else 0}"
    fresh_path = state.path("arrived", first)
    (merge.deliveries(lines).join(applied, APPLIED_SCHEMA.fieldNames(), "left_anti")
     .coalesce(1).write.mode("overwrite").parquet(fresh_path))
    fresh = spark.read.schema(APPLIED_SCHEMA).parquet(fresh_path)
    if fresh.isEmpty():
        return
    own = lines.join(fresh, APPLIED_SCHEMA.fieldNames(), "left_semi").select(lines.columns)
    classified = export.write_classified(
        export.classify_lines(own), state.path("classified", first), mode="overwrite")
    if not by_day:
        _commit(spark, state, classified, fresh, None, compact_ratio)
        return
    day = (fresh.groupBy("file_name").agg(F.max("received_at").alias("latest"))
           .select("file_name", export.utc_day(F.col("latest")).alias("day")))
    for (name,) in day.select("day").distinct().orderBy("day").collect():
        files = day.where(F.col("day") == name)
        _commit(spark, state, classified.join(files, "file_name", "left_semi"),
                fresh.join(files, "file_name", "left_semi"), name, compact_ratio)


def _commit(spark: SparkSession, state: ImportState, classified: DataFrame, fresh: DataFrame,
            import_batch_id: str | None, compact_ratio: float) -> None:
    """Apply the ``classified`` lines of the ``fresh`` deliveries as the next batch."""
    last = _last_commit(spark, state)
    view = committed_view(spark, state, last)
    batch_id = view.last_batch + 1
    batch = f"batch_id={batch_id}"

    fresh.coalesce(1).write.mode("overwrite").parquet(state.path("applied", batch))
    files = fresh.agg(F.count_distinct("file_name")).first()[0]
    export.quarantined_lines(classified).coalesce(1).write.mode("overwrite").parquet(
        state.path("quarantine", batch))

    base_id = last["last_id"] if last else merge.max_id(_history(spark, state))
    delta_path = state.path("deltas", batch)
    (merge.new_snapshot_rows(_history(spark, state), classified, base_id)
     .select(*SNAPSHOT_COLUMNS).write.mode("overwrite").parquet(delta_path))
    new_rows = spark.read.schema(SNAPSHOT_SCHEMA).parquet(delta_path)
    daily_import_check(new_rows).write.mode("overwrite").parquet(state.path("counts", batch))

    # One winner row per touched fixture.
    eval_delta_path = state.path("evaluation-delta", batch)
    touched_fixtures = id_sets(new_rows, "fixture_id")
    (merge.rerank_touched(current_rows(spark, state, view, touched_fixtures), new_rows)
     .write.mode("overwrite").parquet(eval_delta_path))
    touched = spark.read.parquet(eval_delta_path).count()

    base_path, base_batch = view.base_path, view.base_batch
    base_rows = last["base_rows"] if last else spark.read.parquet(base_path).count()
    delta_rows = (last["delta_rows"] if last else 0) + touched
    if delta_rows > compact_ratio * max(base_rows, 1):
        folded = state.path("evaluation-base", f"batch-{batch_id}")
        after = EvaluationView(base_path, base_batch, batch_id)
        ev.build_evaluation(spark, current_rows(spark, state, after), folded,
                            mode="overwrite")
        base_path, base_batch = folded, batch_id
        base_rows, delta_rows = spark.read.parquet(folded).count(), 0

    accepted = new_rows.count()  # their ids run on from base_id
    rejected = spark.read.schema(QUARANTINE_SCHEMA).parquet(
        state.path("quarantine", batch)).count()
    applied_to = f"{view.base_path.rsplit('/', 1)[-1]}+{view.last_batch - view.base_batch}"
    row = (batch_id, import_batch_id, files, accepted, rejected, int(base_id) + accepted,
           applied_to, base_path, base_batch, base_rows, delta_rows)
    (spark.createDataFrame([row], LEDGER_SCHEMA).coalesce(1)
     .write.mode("overwrite").parquet(state.path("ledger", batch)))


def start_export_import(spark: SparkSession, landing: str, state: ImportState,
                        checkpoint: str, files_per_batch: int = 1,
                        available_now: bool = True,
                        compact_ratio: float = COMPACT_RATIO,
                        by_day: bool = False) -> StreamingQuery:
    """Start the continuous import of files landing in ``landing``.

    With ``available_now`` the stream applies every file present and stops;
    otherwise it keeps polling.  ``checkpoint`` holds the stream's progress.
    """
    ensure_started(spark, state)
    stream = (spark.readStream.schema(EXPORT_LINES_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))
    writer = (stream.writeStream
              .foreachBatch(lambda df, _: apply_batch(spark, state, df, compact_ratio, by_day))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
