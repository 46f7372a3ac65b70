"""Shards against an exhaustive minimax partition of small group lists."""

from __future__ import annotations

import random
import zlib
from functools import cache

import pytest

from fixturelens.llm.sharding import even_cuts, shard_documents


def least_maximum(sizes, shards):
    @cache
    def best(start, left):
        if left == 1:
            return sum(sizes[start:])
        return min((max(sum(sizes[start:end]), best(end, left - 1))
                    for end in range(start, len(sizes) + 1)), default=0)
    return best(0, shards)


@pytest.mark.parametrize("cells", [3, 1000])
def test_capacity_is_the_smallest_possible(spark, cells):
    chance = random.Random(cells)
    for trial in range(4):
        sizes = [chance.choice([1, 5, 30, 90 * (trial % 2) + 1]) for _ in range(40)]
        ends = [sum(sizes[:k + 1]) for k in range(len(sizes))]
        cuts = even_cuts(spark.createDataFrame([(e,) for e in ends], "end long"), 6, cells)
        edges = [0, *cuts, ends[-1]]
        assert set(edges) <= {0, *ends} and edges == sorted(edges)
        assert max(b - a for a, b in zip(edges, edges[1:])) == least_maximum(tuple(sizes), 6)


def test_documents_keep_groups_whole_and_slots_gapless(spark, documents):
    rows = [(k, "same" if k % 3 == 0 else f"text {k} " * (k % 9)) for k in range(200)]
    rows += [(None, "é"), (7, None), (7, ""), rows[5], rows[5], (900, "x" * 900)]
    docs = documents(rows).selectExpr("*", "1 as shard", "'a' as size", "0 as one")
    got = shard_documents(spark, docs, 6).collect()
    assert len(got) == len(rows)
    text = {}
    for doc_id, value in rows:
        text.setdefault((doc_id, len((value or "").encode()) + 8), value or "")
    shard_of = {}
    for r in got:
        value = text[r["doc_id"], r["size"]]
        assert r["text_crc32"] == zlib.crc32(value.encode())
        assert shard_of.setdefault(value, r["shard"]) == r["shard"]
    for shard in range(6):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_empty_table(spark, documents):
    assert shard_documents(spark, documents([])).collect() == []
