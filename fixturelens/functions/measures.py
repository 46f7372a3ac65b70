"""Aggregate column builders for rates, coverage and calibration gaps.

Rates are written as one division ``100.0 * hits / n`` in double precision and
rounded half-up (Spark's ``round``), so an exact tie such as 49 of 400 = 12.25
rounds to 12.3.  Division by zero gives null (``try_divide``) instead of an
error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_count() -> Column:
    """Number of rows (0 on no rows)."""
    return F.count(F.lit(1))


def as_int(cond: Column) -> Column:
    """0/1 flag of a condition, null when the condition is null."""
    return cond.cast("int")


def rounded(x: Column, digits: int = 1) -> Column:
    return F.round(x, digits)


def ratio_pct(hits: Column, n: Column, digits: int | None = 1) -> Column:
    """``100 * hits / n`` with null for n = 0; rounded unless digits is None."""
    value = F.try_divide(F.lit(100.0) * hits, n)
    return value if digits is None else F.round(value, digits)


def pct_known(x: Column, digits: int | None = 1) -> Column:
    """100 x mean of the non-null values of a 0/1 column."""
    return ratio_pct(F.sum(x), F.count(x), digits)


def pct_of_rows(x: Column, digits: int | None = 1) -> Column:
    """100 x sum / all rows: a null outcome counts as a miss."""
    return ratio_pct(F.coalesce(F.sum(x), F.lit(0)), F.count(F.lit(1)), digits)


def pct_where(cond: Column, digits: int | None = 1) -> Column:
    """100 x share of rows where the condition holds (null counts as false)."""
    return ratio_pct(F.count_if(F.coalesce(cond, F.lit(False))),
                     F.count(F.lit(1)), digits)


def coverage_pct(x: Column, digits: int | None = 1) -> Column:
    """100 x share of rows where x is not null."""
    return ratio_pct(F.count(x), F.count(F.lit(1)), digits)


def count_where(cond: Column) -> Column:
    """Number of rows where the condition holds (0 on no rows)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def mean(x: Column, digits: int | None = 1) -> Column:
    value = F.avg(x)
    return value if digits is None else F.round(value, digits)


def gap(predicted: Column, observed: Column, digits: int = 1) -> Column:
    """Calibration / confidence gap in points from unrounded inputs."""
    return F.round(predicted - observed, digits)
