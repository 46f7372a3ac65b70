"""Band ladders used by the calibration and confidence tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Predicted BTTS probability bands: lower bound and label, highest first.
BTTS_PROBABILITY_BANDS = [
    (85, "85-100"), (70, "70-84"), (60, "60-69"), (50, "50-59"),
    (40, "40-49"), (30, "30-39"),
]
BTTS_PROBABILITY_OTHER = "0-29"

# BTTS confidence score bands: lower bound and label, highest first.
BTTS_SCORE_BANDS = [
    (90, "90-100 (very high)"), (80, "80-89"), (70, "70-79 (high threshold)"),
    (60, "60-69"), (50, "50-59 (medium threshold)"), (40, "40-49"),
    (30, "30-39"),
]
BTTS_SCORE_OTHER = "below 30 (very low)"

# Result confidence score bands: lower bound and label, highest first.
RESULT_SCORE_BANDS = [
    (80, "80-100 (very high)"), (70, "70-79"), (60, "60-69"), (50, "50-59"),
    (40, "40-49"),
]
RESULT_SCORE_OTHER = "below 40"

# Bands of the picked result's predicted probability: lower bound and label.
PICK_PROBABILITY_BANDS = [(70, "70-100"), (60, "60-69"), (50, "50-59"), (40, "40-49")]
PICK_PROBABILITY_OTHER = "below 40"

# Rating gap bands on |strength_difference|: upper bound and label.
GAP_BANDS = [
    (5, "01: Very close (0-5)"), (10, "02: Close (6-10)"),
    (20, "03: Moderate (11-20)"), (30, "04: Large (21-30)"),
]
# Label of gaps above 30, as the strength tables and the strength confidence
# tables name it.
GAP_OTHER = "05: Huge mismatch (30+)"
GAP_OTHER_SHORT = "05: Huge (30+)"

# Confidence score cut-offs of the labels: high >= 70, medium >= 50, else low.
LABEL_CUTOFFS = [(70, "high"), (50, "medium")]
LABEL_OTHER = "low"


def at_least(col: Column, steps: list[tuple[int, str]], otherwise: str) -> Column:
    """First label whose lower bound the value reaches; null goes to otherwise."""
    expr = None
    for bound, label in steps:
        cond = col >= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def at_most(col: Column, steps: list[tuple[int, str]], otherwise: str) -> Column:
    """First label whose upper bound the value stays within."""
    expr = None
    for bound, label in steps:
        cond = col <= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def btts_probability_band(col: Column) -> Column:
    return at_least(col, BTTS_PROBABILITY_BANDS, BTTS_PROBABILITY_OTHER)


def btts_score_band(col: Column) -> Column:
    return at_least(col, BTTS_SCORE_BANDS, BTTS_SCORE_OTHER)


def result_score_band(col: Column) -> Column:
    return at_least(col, RESULT_SCORE_BANDS, RESULT_SCORE_OTHER)


def pick_probability_band(col: Column) -> Column:
    return at_least(col, PICK_PROBABILITY_BANDS, PICK_PROBABILITY_OTHER)


def gap_band(strength_difference: Column, short_label: bool = False) -> Column:
    other = GAP_OTHER_SHORT if short_label else GAP_OTHER
    return at_most(F.abs(strength_difference), GAP_BANDS, other)


def tier_order(col: Column) -> Column:
    """Sort key of confidence tiers: unknown tiers first, then high, medium, low."""
    return (F.when(col == "high", 1).when(col == "medium", 2)
            .when(col == "low", 3).otherwise(0))
