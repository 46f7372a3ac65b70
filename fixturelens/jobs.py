"""Entry points: one ``(spark, root) -> DataFrame`` function per report and job.

``root`` is a folder holding the tables as Parquet datasets
(``tracker_snapshots.parquet``, ``export_lines.parquet``,
``engine_versions.parquet``).  The reports also take the folder of a published
tracker (``operators.tracker``) and then show its latest version.  Reports over the canonical evaluation set read
it from a table written once per session and source (below the folder named
by ``spark.checkpoint.dir``); load checks read the raw history directly.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturelens.operators import accuracy, merge, tracker
from fixturelens.operators import evaluation as ev
from fixturelens.operators.snapshots import chosen_by_id, latest_of_history
from fixturelens.operators.snapshots import unique_snapshots as unique_rows
from fixturelens.plans import (btts, cards, diagnostics, leagues, loads, predictions, results, strength,
                               teams)
from fixturelens.schema import AWAY, DRAW, HOME, SNAPSHOT_SCHEMA
from fixturelens.session import new_scratch_path, source_version, written_once
from fixturelens.sources import export
from fixturelens.sources.folder import read_export_folder
from fixturelens.sources.tables import (read_engine_versions, read_export_lines,
                                        read_snapshots, table_path)


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot history of ``root``, or the latest version of the tracker published there."""
    if tracker.is_published(spark, root):
        return tracker.published_history(spark, root)
    return read_snapshots(spark, root)


def evaluation_path(spark: SparkSession, root: str) -> str:
    """Where the stored evaluation set of ``root``'s history lives (built if needed)."""
    if tracker.is_published(spark, root):
        accuracy.follow_tracker(spark, root)
        version = tracker.latest_version(spark, root)
        return ev.stored_path(spark, f"{root}:{version}",
                              lambda: accuracy.evaluation_as_of(spark, root, version))
    source = source_version(spark, table_path(root, "tracker_snapshots"))
    return ev.stored_path(
        spark, source, lambda: ev.derive(latest_of_history(read_snapshots(spark, root))))


def evaluation(spark: SparkSession, root: str) -> DataFrame:
    """The stored evaluation set of ``root``'s snapshot history."""
    return spark.read.parquet(evaluation_path(spark, root))


def card_rows(spark: SparkSession, root: str) -> DataFrame:
    return cards.card_outcomes(evaluation(spark, root))


# --- load checks over the raw history ---------------------------------------

def daily_import_check(spark: SparkSession, root: str) -> DataFrame:
    return loads.daily_import_check(snapshots(spark, root))


def import_day_summary(spark: SparkSession, root: str) -> DataFrame:
    return loads.import_day_summary(snapshots(spark, root))


def import_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    return loads.import_batch_summary(snapshots(spark, root))


def engine_model_seen(spark: SparkSession, root: str) -> DataFrame:
    return loads.engine_model_seen(snapshots(spark, root))


def legacy_confidence_conformance(spark: SparkSession, root: str) -> DataFrame:
    return loads.legacy_confidence_conformance(snapshots(spark, root))


def engine_label_conformance(spark: SparkSession, root: str) -> DataFrame:
    return loads.engine_label_conformance(snapshots(spark, root),
                                          read_engine_versions(spark, root))


# --- import, merge and canonical set ----------------------------------------

def classified_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of ``root``'s export files, typed and checked.

    Parsed once per run and written below the scratch folder as accepted
    rows and a quarantine (``status`` folders); the import, the quarantine
    and the merges all read that table.
    """
    def write(path: str) -> None:
        export.write_classified(export.classify_lines(read_export_lines(spark, root)), path)
    source = source_version(spark, table_path(root, "export_lines"))
    return written_once(spark, f"classified:{source}", "classified-lines", write)


def import_export_files(spark: SparkSession, root: str) -> DataFrame:
    return export.accepted_rows(classified_export_lines(spark, root))


def export_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return export.quarantined_lines(classified_export_lines(spark, root))


def export_quarantine_by_file(spark: SparkSession, root: str) -> DataFrame:
    return loads.quarantine_by_file(classified_export_lines(spark, root))


def unique_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return chosen_by_id(snapshots(spark, root), unique_rows)


def new_export_rows(spark: SparkSession, root: str) -> DataFrame:
    """Accepted export rows with ids that continue the history's."""
    return merge.new_snapshot_rows(read_snapshots(spark, root),
                                   classified_export_lines(spark, root))


def merge_export_into_tracker(spark: SparkSession, root: str,
                              store: str | None = None) -> DataFrame:
    """Merge the export rows into the tracker published in ``store`` and return it.

    A new store starts from the history of ``root``, which stays as it is; by
    default each call starts one below the scratch folder.  Files that the
    tracker in ``store`` holds already are not merged again.
    """
    store = store or new_scratch_path(spark, "tracker")
    tracker.start_tracker(spark, store, read_snapshots(spark, root))
    tracker.import_lines(spark, store, classified_export_lines(spark, root))
    return tracker.published_history(spark, store)


def load_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Typed snapshot rows of the CSV export files in ``folder`` and its subfolders.

    Rejected lines are stored beside the accepted ones (``status=rejected``
    below the scratch folder) with file, line number and reason.
    """
    path = new_scratch_path(spark, "classified-folder")
    lines = export.write_classified(
        export.classify_lines(read_export_folder(spark, folder)), path)
    accepted = lines.where(F.col("status") == export.ACCEPTED)
    return accepted.select("file_name", "line_no", *export.IMPORT_COLUMNS[1:])


def _run_daily(spark: SparkSession, root: str, store: str) -> list[tuple]:
    """Import every delivered day into ``store``, oldest first; (day, its run) for each."""
    tracker.start_tracker(spark, store, read_snapshots(spark, root))
    classified = classified_export_lines(spark, root)
    days = (read_export_lines(spark, root)
            .select(export.utc_day(F.col("received_at")).alias("day")).distinct())
    runs = [(day, tracker.import_day(spark, store, classified, day))
            for (day,) in days.orderBy("day").collect()]  # one row per calendar day
    accuracy.follow_tracker(spark, store)
    return runs


def daily_tracker_run(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Import every delivered day into the tracker published in ``store``, oldest first.

    Returns, per day, the rows imported and published and how accurate the
    cards were as of that day's version.  Files already in ``store`` are passed
    over; by default each call starts a new store below the scratch folder.
    Every report shows the published tracker when given ``store`` as its root.
    """
    store = store or new_scratch_path(spark, "tracker")
    reports = [(day, run["rows_imported"], run["tracker_rows"],
                *accuracy.summary_as_of(spark, store, run["version"]))
               for day, run in _run_daily(spark, root, store)]
    return spark.createDataFrame(
        reports, "import_batch_id string, rows_imported long, tracker_rows long, fixtures long, "
        "settled_fixtures long, btts_accuracy_pct double, strength_fulfilment_pct double, "
        "result_accuracy_pct double")


def accuracy_revision_log(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """How each delivery day moved the published accuracy per fixture month and card."""
    store = store or new_scratch_path(spark, "tracker")
    _run_daily(spark, root, store)
    return accuracy.revision_log(spark, store)


def evaluation_latest(spark: SparkSession, root: str) -> DataFrame:
    return ev.evaluation_view(evaluation(spark, root))


def refresh_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Merge the new export rows into the stored evaluation set.

    The refreshed set is written as a new table below the scratch folder and
    returned; the stored set it started from is left as it was.
    """
    rows = merge.refreshed_rows(evaluation(spark, root), new_export_rows(spark, root))
    path = new_scratch_path(spark, "evaluation-refreshed")
    return ev.evaluation_view(ev.build_evaluation(spark, rows, path))


# --- all tracked predictions ---------------------------------------------------

def card_accuracy_by_lead_day(spark: SparkSession, root: str) -> DataFrame:
    return predictions.accuracy_by_lead_day(snapshots(spark, root), evaluation(spark, root))


def model_upgrade_same_fixtures(spark: SparkSession, root: str) -> DataFrame:
    return predictions.model_upgrades(snapshots(spark, root), evaluation(spark, root))


def fixture_settlement_audit(spark: SparkSession, root: str) -> DataFrame:
    """Doubtful outcomes in the history merged with the new export rows."""
    return predictions.settlement_audit(merge_export_into_tracker(spark, root))


def btts_recalibrated_predictions(spark: SparkSession, root: str) -> DataFrame:
    return predictions.recalibrated_btts(evaluation(spark, root))


def team_form_before_match(spark: SparkSession, root: str) -> DataFrame:
    return teams.form_before_match(evaluation(spark, root))


def results_based_ratings(spark: SparkSession, root: str) -> DataFrame:
    return teams.results_based_ratings(evaluation(spark, root))


def league_decision_backtest(spark: SparkSession, root: str) -> DataFrame:
    return leagues.decision_backtest(evaluation(spark, root))


def league_decision_certainty(spark: SparkSession, root: str) -> DataFrame:
    return leagues.decision_certainty(evaluation(spark, root))


def prediction_drift_by_month(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.drift_by_month(evaluation(spark, root))


def accuracy_change_points(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.accuracy_change_points(evaluation(spark, root))


def wrong_prediction_conditions(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.wrong_conditions(evaluation(spark, root))


def skill_over_league_base_rates(spark: SparkSession, root: str) -> DataFrame:
    return predictions.skill_over_base_rates(evaluation(spark, root))


def upcoming_prediction_trust(spark: SparkSession, root: str) -> DataFrame:
    """Coming matches are those from the last tracking day on."""
    e = evaluation(spark, root)
    today = snapshots(spark, root).agg(F.max("tracking_date")).first()[0]
    return predictions.upcoming_trust(e, leagues.decisions(e), today)


# --- BTTS ---------------------------------------------------------------------

def btts_accuracy_by_engine(spark: SparkSession, root: str) -> DataFrame:
    return btts.accuracy_by_engine(evaluation(spark, root))


def btts_accuracy_by_verdict(spark: SparkSession, root: str) -> DataFrame:
    return btts.accuracy_by_verdict(evaluation(spark, root))


def btts_calibration_by_band(spark: SparkSession, root: str) -> DataFrame:
    return btts.calibration_by_band(evaluation(spark, root))


def btts_accuracy_by_league(spark: SparkSession, root: str) -> DataFrame:
    return btts.accuracy_by_league(evaluation(spark, root))


def btts_daily_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return btts.daily_accuracy(evaluation(spark, root))


def btts_accuracy_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return btts.accuracy_by_weekday(evaluation(spark, root))


def btts_confidence_by_label(spark: SparkSession, root: str) -> DataFrame:
    return btts.confidence_by_label(evaluation(spark, root))


def btts_confidence_by_score_band(spark: SparkSession, root: str) -> DataFrame:
    return btts.confidence_by_score_band(evaluation(spark, root))


def btts_confidence_by_league_label(spark: SparkSession, root: str) -> DataFrame:
    return btts.confidence_by_league_label(evaluation(spark, root))


def btts_rolling_7day(spark: SparkSession, root: str) -> DataFrame:
    return btts.rolling_7day(evaluation(spark, root))


# --- team strength ------------------------------------------------------------

def strength_win_rate_by_engine(spark: SparkSession, root: str) -> DataFrame:
    return strength.win_rate_by_engine(evaluation(spark, root))


def strength_win_rate_by_engine_in_app(spark: SparkSession, root: str) -> DataFrame:
    return strength.win_rate_by_engine_in_app(evaluation(spark, root))


def strength_win_rate_by_gap(spark: SparkSession, root: str) -> DataFrame:
    return strength.win_rate_by_gap(evaluation(spark, root))


def strength_win_rate_by_gap_in_app(spark: SparkSession, root: str) -> DataFrame:
    return strength.win_rate_by_gap(evaluation(spark, root), app_only=True)


def draw_rate_by_gap(spark: SparkSession, root: str) -> DataFrame:
    return strength.draw_rate_by_gap(evaluation(spark, root))


def league_home_win_rates(spark: SparkSession, root: str) -> DataFrame:
    return strength.league_result_rates(evaluation(spark, root), HOME)


def league_away_win_rates(spark: SparkSession, root: str) -> DataFrame:
    return strength.league_result_rates(evaluation(spark, root), AWAY)


def league_draw_rates(spark: SparkSession, root: str) -> DataFrame:
    return strength.league_result_rates(evaluation(spark, root), DRAW)


def home_win_rate_spread_by_scope(spark: SparkSession, root: str) -> DataFrame:
    return strength.league_rate_spread(evaluation(spark, root), HOME)


def away_win_rate_spread_by_scope(spark: SparkSession, root: str) -> DataFrame:
    return strength.league_rate_spread(evaluation(spark, root), AWAY)


def draw_rate_spread_by_scope(spark: SparkSession, root: str) -> DataFrame:
    return strength.league_rate_spread(evaluation(spark, root), DRAW)


def strength_win_rate_by_scope(spark: SparkSession, root: str) -> DataFrame:
    return strength.win_rate_by_scope(evaluation(spark, root))


def draw_rate_by_scope(spark: SparkSession, root: str) -> DataFrame:
    return strength.draw_rate_by_scope(evaluation(spark, root))


def home_stronger_outcomes_by_scope(spark: SparkSession, root: str) -> DataFrame:
    return strength.home_stronger_outcomes_by_scope(evaluation(spark, root))


def strength_metrics_by_scope(spark: SparkSession, root: str) -> DataFrame:
    return strength.strength_metrics_by_scope(evaluation(spark, root))


def strength_outcome_gap_summary(spark: SparkSession, root: str) -> DataFrame:
    return strength.outcome_gap_summary(evaluation(spark, root))


def league_strength_win_rates_in_app(spark: SparkSession, root: str) -> DataFrame:
    return strength.league_win_rates_in_app(evaluation(spark, root))


def league_strength_win_rate_spread(spark: SparkSession, root: str) -> DataFrame:
    return strength.league_win_rate_spread(evaluation(spark, root))


def league_rating_spread(spark: SparkSession, root: str) -> DataFrame:
    return strength.league_rating_spread(evaluation(spark, root))


def strength_confidence_by_label(spark: SparkSession, root: str) -> DataFrame:
    return strength.confidence_by_label(evaluation(spark, root))


def strength_tier_expectation(spark: SparkSession, root: str) -> DataFrame:
    return strength.tier_expectation(evaluation(spark, root))


def strength_confidence_by_label_in_app(spark: SparkSession, root: str) -> DataFrame:
    return strength.confidence_by_label(evaluation(spark, root), app_only=True)


def strength_confidence_by_label_and_gap(spark: SparkSession, root: str) -> DataFrame:
    return strength.confidence_by_label_and_gap(evaluation(spark, root))


def strength_confidence_by_label_and_gap_in_app(spark: SparkSession,
                                                root: str) -> DataFrame:
    return strength.confidence_by_label_and_gap(evaluation(spark, root), app_only=True)


# --- match result ---------------------------------------------------------------

def result_distribution(spark: SparkSession, root: str) -> DataFrame:
    return results.distribution(evaluation(spark, root))


def result_pick_coverage(spark: SparkSession, root: str) -> DataFrame:
    return results.pick_coverage(evaluation(spark, root))


def result_pick_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return results.pick_accuracy(evaluation(spark, root))


def result_calibration_by_band(spark: SparkSession, root: str) -> DataFrame:
    return results.calibration_by_band(evaluation(spark, root))


def league_result_pick_quality(spark: SparkSession, root: str) -> DataFrame:
    return results.league_pick_quality(evaluation(spark, root))


def results_by_competition_type(spark: SparkSession, root: str) -> DataFrame:
    return results.by_competition_type(evaluation(spark, root))


def result_confidence_by_label(spark: SparkSession, root: str) -> DataFrame:
    return results.confidence_by_label(evaluation(spark, root))


def result_confidence_by_label_in_app(spark: SparkSession, root: str) -> DataFrame:
    return results.confidence_by_label(evaluation(spark, root), app_only=True)


def result_confidence_by_label_and_pick(spark: SparkSession, root: str) -> DataFrame:
    return results.confidence_by_label_and_pick(evaluation(spark, root))


def result_confidence_by_label_and_pick_in_app(spark: SparkSession,
                                               root: str) -> DataFrame:
    return results.confidence_by_label_and_pick(evaluation(spark, root), app_only=True)


def result_confidence_by_score_band(spark: SparkSession, root: str) -> DataFrame:
    return results.confidence_by_score_band(evaluation(spark, root))


def result_confidence_by_score_band_in_app(spark: SparkSession, root: str) -> DataFrame:
    return results.confidence_by_score_band(evaluation(spark, root), app_only=True)


def league_result_calibration(spark: SparkSession, root: str) -> DataFrame:
    return results.league_calibration(evaluation(spark, root))


def league_away_pick_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return results.league_away_pick_accuracy(evaluation(spark, root))


# --- cards, versions, trends ------------------------------------------------------

def card_outcomes_long(spark: SparkSession, root: str) -> DataFrame:
    return card_rows(spark, root)


def engine_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    return cards.engine_model_comparison(evaluation(spark, root))


def high_confidence_by_engine_card(spark: SparkSession, root: str) -> DataFrame:
    return cards.high_confidence_by_engine_card(card_rows(spark, root))


def monthly_model_report(spark: SparkSession, root: str) -> DataFrame:
    return cards.monthly_report(evaluation(spark, root))


def confidence_fulfilment_by_tier(spark: SparkSession, root: str) -> DataFrame:
    return cards.fulfilment_by_tier(card_rows(spark, root))


def confidence_tier_separation(spark: SparkSession, root: str) -> DataFrame:
    return cards.tier_separation(evaluation(spark, root))


def card_fulfilment_combinations(spark: SparkSession, root: str) -> DataFrame:
    return cards.fulfilment_combinations(evaluation(spark, root))


def league_card_tier_fulfilment(spark: SparkSession, root: str) -> DataFrame:
    return cards.league_tier_fulfilment(card_rows(spark, root))


def daily_card_fulfilment(spark: SparkSession, root: str) -> DataFrame:
    return cards.daily_fulfilment(card_rows(spark, root))


def card_rolling_7day(spark: SparkSession, root: str) -> DataFrame:
    return cards.rolling_7day(card_rows(spark, root))


# --- leagues --------------------------------------------------------------------

def league_decisions(spark: SparkSession, root: str) -> DataFrame:
    return leagues.decisions(evaluation(spark, root))


def league_decisions_by_month(spark: SparkSession, root: str) -> DataFrame:
    return leagues.decisions_by_month(evaluation(spark, root))


def league_reliability(spark: SparkSession, root: str) -> DataFrame:
    return leagues.reliability(evaluation(spark, root))


def league_card_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return leagues.card_percentiles(evaluation(spark, root))


def league_recent_reliability(spark: SparkSession, root: str) -> DataFrame:
    return leagues.recent_reliability(evaluation(spark, root))


# Every report over the evaluation set, the raw history or the export lines,
# by output name.
REPORTS = {
    "daily_import_check": daily_import_check,
    "import_day_summary": import_day_summary,
    "import_batch_summary": import_batch_summary,
    "engine_model_seen": engine_model_seen,
    "engine_label_conformance": engine_label_conformance,
    "legacy_confidence_conformance": legacy_confidence_conformance,
    "export_quarantine_by_file": export_quarantine_by_file,
    "btts_accuracy_by_engine": btts_accuracy_by_engine,
    "btts_accuracy_by_verdict": btts_accuracy_by_verdict,
    "btts_calibration_by_band": btts_calibration_by_band,
    "btts_accuracy_by_league": btts_accuracy_by_league,
    "btts_daily_accuracy": btts_daily_accuracy,
    "btts_accuracy_by_weekday": btts_accuracy_by_weekday,
    "btts_confidence_by_label": btts_confidence_by_label,
    "btts_confidence_by_score_band": btts_confidence_by_score_band,
    "btts_confidence_by_league_label": btts_confidence_by_league_label,
    "btts_rolling_7day": btts_rolling_7day,
    "strength_win_rate_by_engine": strength_win_rate_by_engine,
    "strength_win_rate_by_engine_in_app": strength_win_rate_by_engine_in_app,
    "strength_win_rate_by_gap": strength_win_rate_by_gap,
    "strength_win_rate_by_gap_in_app": strength_win_rate_by_gap_in_app,
    "draw_rate_by_gap": draw_rate_by_gap,
    "league_home_win_rates": league_home_win_rates,
    "league_away_win_rates": league_away_win_rates,
    "league_draw_rates": league_draw_rates,
    "home_win_rate_spread_by_scope": home_win_rate_spread_by_scope,
    "away_win_rate_spread_by_scope": away_win_rate_spread_by_scope,
    "draw_rate_spread_by_scope": draw_rate_spread_by_scope,
    "strength_win_rate_by_scope": strength_win_rate_by_scope,
    "draw_rate_by_scope": draw_rate_by_scope,
    "home_stronger_outcomes_by_scope": home_stronger_outcomes_by_scope,
    "strength_metrics_by_scope": strength_metrics_by_scope,
    "strength_outcome_gap_summary": strength_outcome_gap_summary,
    "league_strength_win_rates_in_app": league_strength_win_rates_in_app,
    "league_strength_win_rate_spread": league_strength_win_rate_spread,
    "league_rating_spread": league_rating_spread,
    "strength_confidence_by_label": strength_confidence_by_label,
    "strength_tier_expectation": strength_tier_expectation,
    "strength_confidence_by_label_in_app": strength_confidence_by_label_in_app,
    "strength_confidence_by_label_and_gap": strength_confidence_by_label_and_gap,
    "strength_confidence_by_label_and_gap_in_app":
        strength_confidence_by_label_and_gap_in_app,
    "result_distribution": result_distribution,
    "result_pick_coverage": result_pick_coverage,
    "result_pick_accuracy": result_pick_accuracy,
    "result_calibration_by_band": result_calibration_by_band,
    "league_result_pick_quality": league_result_pick_quality,
    "results_by_competition_type": results_by_competition_type,
    "result_confidence_by_label": result_confidence_by_label,
    "result_confidence_by_label_in_app": result_confidence_by_label_in_app,
    "result_confidence_by_label_and_pick": result_confidence_by_label_and_pick,
    "result_confidence_by_label_and_pick_in_app":
        result_confidence_by_label_and_pick_in_app,
    "result_confidence_by_score_band": result_confidence_by_score_band,
    "result_confidence_by_score_band_in_app": result_confidence_by_score_band_in_app,
    "league_away_pick_accuracy": league_away_pick_accuracy,
    "league_result_calibration": league_result_calibration,
    "card_outcomes_long": card_outcomes_long,
    "engine_model_comparison": engine_model_comparison,
    "high_confidence_by_engine_card": high_confidence_by_engine_card,
    "monthly_model_report": monthly_model_report,
    "confidence_fulfilment_by_tier": confidence_fulfilment_by_tier,
    "card_fulfilment_combinations": card_fulfilment_combinations,
    "confidence_tier_separation": confidence_tier_separation,
    "league_card_tier_fulfilment": league_card_tier_fulfilment,
    "daily_card_fulfilment": daily_card_fulfilment,
    "card_rolling_7day": card_rolling_7day,
    "league_decisions": league_decisions,
    "league_decisions_by_month": league_decisions_by_month,
    "league_reliability": league_reliability,
    "league_card_percentiles": league_card_percentiles,
    "league_recent_reliability": league_recent_reliability,
}


SUITE_SCHEMA = "report string, rows bigint, path string"


def run_report_suite(spark: SparkSession, root: str, out_dir: str,
                     run_date: str, parallel_reports: int = 8) -> DataFrame:
    """Write every report's result set to ``out_dir/run_date=<d>/<report>``.

    The evaluation set is built once, first; the reports then run as
    independent Spark jobs, ``parallel_reports`` at a time, so small report
    jobs share the cluster instead of queueing behind each other.  Returns
    one row per report with its row count and folder.
    """
    evaluation(spark, root)
    base = f"{out_dir.rstrip('/')}/run_date={run_date}"

    def write(item):
        name, job = item
        path = f"{base}/{name}"
        job(spark, root).write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count(), path

    with ThreadPoolExecutor(max_workers=max(1, parallel_reports)) as pool:
        written = list(pool.map(write, REPORTS.items()))
    return spark.createDataFrame(written, SUITE_SCHEMA)


def report_suite_run(spark: SparkSession, root: str) -> DataFrame:
    """The report suite for today's run date, written below the scratch folder."""
    run_date = datetime.now(timezone.utc).strftime("%Y-%m-%d")
    return run_report_suite(spark, root, new_scratch_path(spark, "reports"), run_date)
