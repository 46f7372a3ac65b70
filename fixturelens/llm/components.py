"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturelens.llm.tables import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node it reaches.

    Each round hangs the larger neighbours of every node under the smallest
    one, then the smaller ones too, until the links form stars.  Both steps
    are a minimum per node and a join, so a node with very many links is
    pre-aggregated and its join can be split.  Every round is stored.
    """
    links = stored(spark, _ordered(links, "a", "b"), "links")
    state = _state(links)
    while state[0]:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(
            "a", F.least("a", "low").alias("low"))
        large = stored(spark, _ordered(
            both.where("b > a").join(least, "a"), "b", "low"), "links")
        low = large.groupBy("b").agg(F.min("a").alias("low"))
        small = large.join(low, "b")
        links = stored(spark, _ordered(
            small.select(F.col("a").alias("x"), "low").unionAll(small.select("b", "low")),
            "x", "low"), "links")
        now = _state(links)
        if now == state:
            break
        state = now
    root = links.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return root.unionAll(links.select("a", "a").distinct().toDF("node", "root"))


def _ordered(links: DataFrame, x: str, y: str) -> DataFrame:
    """Distinct links with the smaller end as ``a``, without loops."""
    return links.where(F.col(x) != F.col(y)).select(
        F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    """Count and an order-free checksum of the links."""
    return tuple(links.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0)),
                           F.coalesce(F.sum(F.xxhash64("b", "a") % 1000003), F.lit(0))).first())
