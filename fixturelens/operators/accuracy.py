"""Evaluation set and accuracy figures that follow the published tracker.

For each published version only the fixtures on its tracking days are ranked
again.  Their old and new rows tell what the version added to the figures per
fixture month and card, what it removed and what it changed; everything else
stays as it was.  Both are kept in the tracker's store, one folder per run, and
count once the run's figures are complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixturelens.functions.measures import ratio_pct
from fixturelens.operators import merge
from fixturelens.operators.evaluation import derive
from fixturelens.operators.snapshots import (first_per_group, id_sets, latest_of_history,
                                             of_fixtures)
from fixturelens.operators.tracker import published_runs, run_rows
from fixturelens.schema import CURRENT_ENGINE
from fixturelens.session import path_exists

CARDS = {"BTTS": "btts_correct", "Strength": "strength_fulfilled", "Result": "result_correct"}
#: Counted like cards, with 1 for every row and every settled one.
ALL, SETTLED = "all fixtures", "settled fixtures"

# ``dated`` fixtures have an id and a date and are listed by month.
KEYS = ["dated", "month", "card"]
FIGURES = ("dated boolean, month string, card string, added long, removed long, changed long, "
           "fixtures long, correct long, fixtures_before long, correct_before long")


def _of_run(spark: SparkSession, store: str, table: str, schema: T.StructType | str,
            upto: int) -> DataFrame:
    """Rows of ``table`` with the version they belong to, up to version ``upto``."""
    runs = published_runs(spark, store).where(F.col("version") <= upto).select("run", "version")
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    schema = T.StructType(schema.fields + [T.StructField("run", T.StringType())])
    return spark.read.schema(schema).parquet(f"{store}/{table}").join(F.broadcast(runs), "run")


def _row_schema(spark: SparkSession, store: str) -> T.StructType:
    first = published_runs(spark, store).where("version = 0").first()["run"]
    return spark.read.parquet(f"{store}/evaluation/run={first}").schema


def evaluation_as_of(spark: SparkSession, store: str, version: int,
                     fixtures: DataFrame | None = None) -> DataFrame:
    """One derived row per fixture as of ``version``, without display names.

    ``fixtures`` may hold the ``id_sets`` of the only fixtures that matter.
    """
    rows = _of_run(spark, store, "evaluation", _row_schema(spark, store), version)
    if fixtures is not None:
        rows = of_fixtures(rows, fixtures)
    return first_per_group(rows, ["fixture_id"], [F.col("version").desc()]).select(
        *merge.ROW_COLUMNS)


def figures_as_of(spark: SparkSession, store: str, version: int) -> DataFrame:
    """Fixtures that count and correct ones, per month and card, as of ``version``."""
    rows = _of_run(spark, store, "figures", FIGURES, version)
    return rows.groupBy(*KEYS).agg(F.max_by("fixtures", "version").alias("fixtures"),
                                   F.max_by("correct", "version").alias("correct"))


def _counted(rows: DataFrame, name: str) -> DataFrame:
    """One row per fixture and card that counts, with its value as ``name``."""
    current = F.col("settled") & (F.col("prediction_engine_version") == CURRENT_ENGINE)
    values = {ALL: F.lit(1), SETTLED: F.when(F.col("settled"), 1),
              **{card: F.when(current, F.col(flag)) for card, flag in CARDS.items()}}
    return rows.select(
        "fixture_id", F.date_format("fixture_date", "yyyy-MM").alias("month"),
        (F.col("fixture_id").isNotNull() & F.col("fixture_date").isNotNull()).alias("dated"),
        F.inline(F.array(*[F.struct(F.lit(card).alias("card"), value.cast("int").alias(name))
                           for card, value in values.items()]))).where(F.col(name).isNotNull())


def _changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What turning the fixtures ``old`` into ``new`` does to each month and card."""
    both = _counted(old, "before").unionByName(
        _counted(new, "after"), allowMissingColumns=True).groupBy("fixture_id", *KEYS).agg(
        F.max("before").alias("before"), F.max("after").alias("after"))
    was, now = F.col("before").isNotNull(), F.col("after").isNotNull()
    total: dict[str, Column] = {
        "added": F.count_if(now & ~was), "removed": F.count_if(was & ~now),
        "changed": F.count_if(F.coalesce(F.col("before") != F.col("after"), F.lit(False))),
        "more_correct": F.coalesce(F.sum("after"), F.lit(0)) - F.coalesce(F.sum("before"), F.lit(0))}
    return both.groupBy(*KEYS).agg(*[c.alias(n) for n, c in total.items()]).where(
        "added + removed + changed > 0")


def follow_tracker(spark: SparkSession, store: str) -> None:
    """Bring evaluation and figures up to the latest published version."""
    for run in published_runs(spark, store).orderBy("version").collect():  # one row per import
        if not path_exists(spark, f"{store}/figures/run={run['run']}/_SUCCESS"):
            _follow(spark, store, run)


def _follow(spark: SparkSession, store: str, run: Row) -> None:
    rows, before = run_rows(spark, store, run["run"]), run["version"] - 1
    path = f"{store}/evaluation/run={run['run']}"
    if before < 0:
        derive(latest_of_history(rows)).select(*merge.ROW_COLUMNS).write.mode(
            "overwrite").parquet(path)
        new = spark.read.parquet(path)
        old = new.where("false")
        figures = spark.createDataFrame([], FIGURES).select(*KEYS, "fixtures", "correct")
    else:
        held = evaluation_as_of(spark, store, before, id_sets(rows, "fixture_id"))
        merge.rerank_touched(held, rows).write.mode("overwrite").parquet(path)
        new = spark.read.schema(_row_schema(spark, store)).parquet(path)
        touched = new.select(F.col("fixture_id").alias("_touched"))
        old = held.join(touched, held["fixture_id"].eqNullSafe(touched["_touched"]), "left_semi")
        figures = figures_as_of(spark, store, before)
    had = figures.select(*[F.col(k).alias(f"_{k}") for k in KEYS], F.col("fixtures").alias("_n"),
                         F.col("correct").alias("_correct"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEYS]
    fixtures, correct = (F.coalesce(c, F.lit(0)) for c in ("_n", "_correct"))
    _changes(old, new).join(had, same, "left").select(
        *KEYS, "added", "removed", "changed",
        (fixtures + F.col("added") - F.col("removed")).alias("fixtures"),
        (correct + F.col("more_correct")).alias("correct"), fixtures.alias("fixtures_before"),
        correct.alias("correct_before")
    ).coalesce(1).write.mode("overwrite").parquet(f"{store}/figures/run={run['run']}")


def summary_as_of(spark: SparkSession, store: str, version: int) -> Row:
    """Fixtures, settled ones and each card's accuracy on settled current ones."""
    of = lambda card, value: F.sum(F.when(F.col("card") == card, F.col(value)))
    return figures_as_of(spark, store, version).agg(
        *[F.coalesce(of(card, "fixtures"), F.lit(0)).alias(name) for card, name in
          ((ALL, "fixtures"), (SETTLED, "settled_fixtures"))],
        *[ratio_pct(of(card, "correct"), of(card, "fixtures")).alias(card) for card in CARDS]).first()


def revision_log(spark: SparkSession, store: str) -> DataFrame:
    """Every move of the published accuracy figures: which import brought it, and what it did.

    One row per import, fixture month and card with a difference to the version
    before.  Accuracies are null without fixtures.
    """
    runs = published_runs(spark, store).select("version", "import_batch_id")
    rows = _of_run(spark, store, "figures", FIGURES, 1 << 30).where("version > 0 and dated").where(
        F.col("card").isin(list(CARDS)))
    return rows.join(F.broadcast(runs), "version").select(
        "import_batch_id", "month", "card", "added", "removed", "changed", "fixtures", "correct",
        ratio_pct(F.col("correct_before"), F.col("fixtures_before")).alias("accuracy_before_pct"),
        ratio_pct(F.col("correct"), F.col("fixtures")).alias("accuracy_after_pct"))
