"""Load checks over the raw snapshot history (duplicates included).

These read ``tracker_snapshots`` as loaded, before any deduplication, so a
day's delivery can be checked against what the tracker exported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixturelens.functions.measures import count_where, ratio_pct, row_count
from fixturelens.functions.text import non_blank, vocab_lower


def _result_counts() -> list:
    settled = non_blank(F.col("result"))
    return [count_where(settled).alias("with_result"),
            count_where(~settled).alias("pending_result")]


def daily_import_check(snapshots: DataFrame) -> DataFrame:
    """Per tracking day: rows, rows with BTTS confidence, settled and pending."""
    return (snapshots.groupBy("tracking_date")
            .agg(row_count().alias("rows"),
                 F.count("btts_confidence_label").alias("with_btts_confidence"),
                 *_result_counts())
            .orderBy(F.col("tracking_date").asc_nulls_first()))


def import_day_summary(snapshots: DataFrame, days: int = 10) -> DataFrame:
    """The latest tracking days with per-card confidence presence.

    Aggregates first, then keeps the ``days`` greatest dates with a top-k
    (TakeOrderedAndProject) over the per-day rows.
    """
    return (snapshots.groupBy("tracking_date")
            .agg(row_count().alias("rows"),
                 F.count("btts_confidence_label").alias("with_btts_conf"),
                 F.count("team_strength_confidence_label").alias("with_strength_conf"),
                 F.count("result_confidence_label").alias("with_result_conf"),
                 *_result_counts())
            .orderBy(F.col("tracking_date").desc_nulls_last())
            .limit(days))


def import_batch_summary(snapshots: DataFrame, batches: int = 10) -> DataFrame:
    """The most recent import batches per source file."""
    return (snapshots.groupBy("import_batch_id", "source_file_name")
            .agg(F.min("imported_at").alias("first_imported_at"),
                 row_count().alias("rows"),
                 F.count_distinct("fixture_date").alias("fixture_dates"))
            .orderBy(F.col("import_batch_id").desc_nulls_last(),
                     F.col("source_file_name").asc_nulls_last())
            .limit(batches))


def engine_model_seen(snapshots: DataFrame) -> DataFrame:
    """Engine and model versions as stored, with rows and first/last day."""
    return (snapshots.groupBy("prediction_engine_version", "model_version")
            .agg(row_count().alias("rows"),
                 F.min("tracking_date").alias("first_seen"),
                 F.max("tracking_date").alias("last_seen"))
            .orderBy(F.col("prediction_engine_version").asc_nulls_first(),
                     F.col("model_version").asc_nulls_first()))


def engine_label_conformance(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Stored engine labels against the registry's live periods.

    The snapshots are first reduced to counts per (normalised label,
    tracking_date), at most one row per label and day, and only that reduced
    frame meets the registry in the date-range join.  On a day two versions
    cover, the later ``live_from`` wins.
    """
    per_day = (snapshots
               .groupBy(vocab_lower(F.col("prediction_engine_version")).alias("engine_label"),
                        "tracking_date")
               .agg(row_count().alias("rows")))
    live = (registry.filter(F.col("live_from").isNotNull())
            .select(F.col("version_code").alias("registry_version"),
                    "live_from", "live_to"))
    covered = (F.col("live_from") <= F.col("tracking_date")) & (
        F.col("live_to").isNull() | (F.col("tracking_date") <= F.col("live_to")))
    candidates = per_day.join(live, covered, "left")
    latest_live = F.max_by(F.col("registry_version"), F.col("live_from"))
    resolved = (candidates.groupBy("engine_label", "tracking_date")
                .agg(F.first("rows").alias("rows"), latest_live.alias("registry_version")))
    matches = F.coalesce(
        F.col("engine_label") == vocab_lower(F.col("registry_version")), F.lit(False))
    return (resolved.groupBy("engine_label", "registry_version")
            .agg(F.sum("rows").alias("rows"))
            .withColumn("matches", matches)
            .orderBy(F.col("engine_label").asc_nulls_first(),
                     F.col("registry_version").asc_nulls_first()))


# Source of the legacy single confidence label that the strength-gap engine
# wrote, and its rule on abs(strength_difference): above 20 high, 11 to 20
# medium, 10 or less low.
LEGACY_GAP_SOURCE = "strength_gap_v2"
LEGACY_HIGH_ABOVE, LEGACY_MEDIUM_ABOVE = 20, 10


def legacy_gap_label(strength_difference: Column) -> Column:
    gap = F.abs(strength_difference)
    return (F.when(gap > LEGACY_HIGH_ABOVE, "high").when(gap > LEGACY_MEDIUM_ABOVE, "medium")
            .when(gap.isNotNull(), "low"))


def legacy_confidence_conformance(snapshots: DataFrame) -> DataFrame:
    """Stored legacy labels of strength-gap rows against the gap rule.

    Per normalised engine label and stored label: snapshot rows, rows with a
    rating gap, rows whose label equals the rule's, and that share of the
    rows with a gap.
    """
    source = vocab_lower(F.col("confidence_source")) == LEGACY_GAP_SOURCE
    stored = vocab_lower(F.col("confidence"))
    gap = F.abs(F.col("strength_difference"))
    rule = legacy_gap_label(F.col("strength_difference"))
    conforming = count_where(rule == stored)
    return (snapshots.filter(source)
            .groupBy(vocab_lower(F.col("prediction_engine_version")).alias("engine_label"),
                     stored.alias("stored_label"))
            .agg(row_count().alias("rows"), F.count(gap).alias("rows_with_gap"),
                 conforming.alias("conforming"),
                 ratio_pct(conforming, F.count(gap)).alias("conformance_pct"),
                 F.min(gap).alias("min_gap"), F.max(gap).alias("max_gap"))
            .orderBy(F.col("engine_label").asc_nulls_first(),
                     F.col("stored_label").asc_nulls_first()))


# Rejection reasons of the export import, in the order its checks apply.
REJECT_REASONS = ["field_count", "missing_key", "bad_key", "bad_number"]


def quarantine_by_file(classified: DataFrame) -> DataFrame:
    """Per delivered export file: data lines, accepted, rejected by reason.

    ``classified`` holds every non-blank data line with its rejection reason
    (null = accepted), as the import writes it.  Files with the most rejected
    lines come first, to decide which deliveries to request again.
    """
    reason = F.col("reject_reason")
    return (classified.groupBy("file_name")
            .agg(F.min("received_at").alias("received_at"),
                 row_count().alias("data_lines"),
                 count_where(reason.isNull()).alias("accepted"),
                 count_where(reason.isNotNull()).alias("rejected"),
                 *[count_where(reason == r).alias(r) for r in REJECT_REASONS])
            .withColumn("rejected_pct",
                        ratio_pct(F.col("rejected"), F.col("data_lines")))
            .orderBy(F.col("rejected").desc(), "file_name"))


# SQL (DuckDB) stating the result of each table above, over the raw history.
DAILY_IMPORT_CHECK_SQL = """
SELECT tracking_date, count(*) AS rows,
       count(btts_confidence_label) AS with_btts_confidence,
       count(*) FILTER (WHERE trim(result) <> '') AS with_result,
       count(*) FILTER (WHERE result IS NULL OR trim(result) = '') AS pending_result
FROM tracker_snapshots GROUP BY tracking_date
"""

IMPORT_DAY_SUMMARY_SQL = """
SELECT tracking_date, count(*) AS rows,
       count(btts_confidence_label) AS with_btts_conf,
       count(team_strength_confidence_label) AS with_strength_conf,
       count(result_confidence_label) AS with_result_conf,
       count(*) FILTER (WHERE trim(result) <> '') AS with_result,
       count(*) FILTER (WHERE result IS NULL OR trim(result) = '') AS pending_result
FROM tracker_snapshots GROUP BY tracking_date
ORDER BY tracking_date DESC NULLS LAST LIMIT 10
"""

IMPORT_BATCH_SUMMARY_SQL = """
SELECT import_batch_id, source_file_name, min(imported_at) AS first_imported_at,
       count(*) AS rows, count(DISTINCT fixture_date) AS fixture_dates
FROM tracker_snapshots GROUP BY import_batch_id, source_file_name
ORDER BY import_batch_id DESC NULLS LAST, source_file_name ASC NULLS LAST LIMIT 10
"""

ENGINE_MODEL_SEEN_SQL = """
SELECT prediction_engine_version, model_version, count(*) AS rows,
       min(tracking_date) AS first_seen, max(tracking_date) AS last_seen
FROM tracker_snapshots GROUP BY prediction_engine_version, model_version
"""

ENGINE_LABEL_CONFORMANCE_SQL = """
WITH labelled AS (
    SELECT lower(trim(s.prediction_engine_version)) AS engine_label,
           (SELECT v.version_code FROM engine_versions v
            WHERE v.live_from <= s.tracking_date
              AND (v.live_to IS NULL OR s.tracking_date <= v.live_to)
            ORDER BY v.live_from DESC LIMIT 1) AS registry_version
    FROM tracker_snapshots s)
SELECT engine_label, registry_version, count(*) AS rows,
       coalesce(engine_label = lower(trim(registry_version)), false) AS matches
FROM labelled GROUP BY engine_label, registry_version
"""

LEGACY_CONFIDENCE_CONFORMANCE_SQL = """
WITH rows AS (
    SELECT lower(trim(prediction_engine_version)) AS engine_label,
           lower(trim(confidence)) AS stored_label,
           abs(strength_difference) AS gap,
           CASE WHEN abs(strength_difference) > 20 THEN 'high'
                WHEN abs(strength_difference) > 10 THEN 'medium'
                WHEN strength_difference IS NOT NULL THEN 'low' END AS rule_label
    FROM tracker_snapshots
    WHERE lower(trim(confidence_source)) = 'strength_gap_v2')
SELECT engine_label, stored_label, count(*) AS rows, count(gap) AS rows_with_gap,
       count(*) FILTER (WHERE rule_label = stored_label) AS conforming,
       round(100.0::DOUBLE * count(*) FILTER (WHERE rule_label = stored_label)
             / nullif(count(gap), 0), 1) AS conformance_pct,
       min(gap) AS min_gap, max(gap) AS max_gap
FROM rows GROUP BY engine_label, stored_label
"""
