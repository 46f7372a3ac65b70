"""Row filters over the evaluation set shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixturelens.schema import CURRENT_ENGINE, IN_APP, NOT_IN_APP


LEAGUE = ["league_name", "country"]


def settled(e: DataFrame) -> DataFrame:
    """Fixtures whose latest snapshot carries a result."""
    return e.filter(F.col("settled"))


def current_engine(e: DataFrame) -> DataFrame:
    return e.filter(F.col("prediction_engine_version") == CURRENT_ENGINE)


def settled_current(e: DataFrame) -> DataFrame:
    """Settled fixtures scored by the current engine."""
    return e.filter(F.col("settled")
                    & (F.col("prediction_engine_version") == CURRENT_ENGINE))


def rated(e: DataFrame) -> DataFrame:
    """Both overall ratings present and different."""
    return e.filter(F.col("rated"))


def in_app(e: DataFrame) -> DataFrame:
    return e.filter(F.col("in_app"))


def app_status(in_app_col: str = "in_app") -> Column:
    return F.when(F.col(in_app_col), F.lit(IN_APP)).otherwise(F.lit(NOT_IN_APP))


def result_is(value: str) -> Column:
    return F.col("result") == F.lit(value)
