"""Table schemas and the fixed vocabularies of the tracker."""

from __future__ import annotations

from pyspark.sql import types as T

# Tracker snapshot columns in table order, with their Spark types.
SNAPSHOT_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("fixture_id", T.LongType()),
    ("fixture_date", T.DateType()),
    ("tracking_date", T.DateType()),
    ("league_name", T.StringType()),
    ("country", T.StringType()),
    ("competition_type", T.StringType()),
    ("home_team", T.StringType()),
    ("away_team", T.StringType()),
    ("venue", T.StringType()),
    ("btts_yes", T.IntegerType()),
    ("btts_no", T.IntegerType()),
    ("btts_verdict", T.StringType()),
    ("league_ranking_pct", T.DecimalType(5, 2)),
    ("matches_analysed", T.IntegerType()),
    ("result_home", T.IntegerType()),
    ("result_draw", T.IntegerType()),
    ("result_away", T.IntegerType()),
    ("attack_home", T.IntegerType()),
    ("attack_away", T.IntegerType()),
    ("defence_home", T.IntegerType()),
    ("defence_away", T.IntegerType()),
    ("form_home", T.IntegerType()),
    ("form_away", T.IntegerType()),
    ("overall_home", T.IntegerType()),
    ("overall_away", T.IntegerType()),
    ("strength_difference", T.IntegerType()),
    ("strength_verdict", T.StringType()),
    ("confidence", T.StringType()),
    ("confidence_source", T.StringType()),
    ("btts_confidence_label", T.StringType()),
    ("btts_confidence_score", T.IntegerType()),
    ("btts_confidence_source", T.StringType()),
    ("team_strength_confidence_label", T.StringType()),
    ("team_strength_confidence_score", T.IntegerType()),
    ("team_strength_confidence_source", T.StringType()),
    ("result_confidence_label", T.StringType()),
    ("result_confidence_score", T.IntegerType()),
    ("result_confidence_source", T.StringType()),
    ("score_home", T.IntegerType()),
    ("score_away", T.IntegerType()),
    ("outcome_home", T.StringType()),
    ("outcome_away", T.StringType()),
    ("result", T.StringType()),
    ("model_version", T.StringType()),
    ("prediction_engine_version", T.StringType()),
    ("import_batch_id", T.StringType()),
    ("source_file_name", T.StringType()),
    ("imported_at", T.TimestampType()),
]

SNAPSHOT_COLUMNS = [name for name, _ in SNAPSHOT_FIELDS]
SNAPSHOT_TYPES = dict(SNAPSHOT_FIELDS)
SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField(name, dtype, nullable=True) for name, dtype in SNAPSHOT_FIELDS])

EXPORT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

ENGINE_VERSIONS_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("version_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("live_from", T.DateType()),
    T.StructField("live_to", T.DateType()),
    T.StructField("is_active", T.IntegerType()),
    T.StructField("notes", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

# Export header names that differ from the tracker column they load into.
EXPORT_RENAMES = {
    "league_ranking_percentage": "league_ranking_pct",
    "away_score": "score_away",
}

# Tracker columns that an export file carries (all but the surrogate id, the
# engine version and the three load-audit columns).
EXPORT_TARGET_COLUMNS = [
    c for c in SNAPSHOT_COLUMNS
    if c not in ("id", "prediction_engine_version", "import_batch_id",
                 "source_file_name", "imported_at")
]

# Engine version stamped on every imported export row.
IMPORT_ENGINE_VERSION = "v3.0"

# The engine version the current-engine reports read.
CURRENT_ENGINE = "v3.0"

# Result vocabulary once a fixture is settled.
HOME, DRAW, AWAY = "HOME", "DRAW", "AWAY"

# Confidence tiers, in report order.
TIERS = ["high", "medium", "low"]

# Confidence sources written by the per-card confidence scorer.
BTTS_SOURCE = "btts_confidence_v1"
STRENGTH_SOURCE = "team_strength_confidence_v1"
RESULT_SOURCE = "result_confidence_v1"

# Scope labels of the all-leagues versus in-app comparisons.
SCOPE_ALL = "ALL LEAGUES"
SCOPE_IN_APP = "IN-APP LEAGUES"

# App status labels of per-league tables.
IN_APP = "IN APP"
NOT_IN_APP = "NOT IN APP"
