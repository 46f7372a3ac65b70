"""The mixed order keeps every source within one block of its target."""

from __future__ import annotations

import random

from fixturelens.llm import mixing
from fixturelens.llm.mixing import mix_sources, schedule


def furthest_off(share, places, slots):
    """The most blocks by which a source is ahead of or behind its share."""
    total = sum(share.values())
    return max(max(abs(k - p * w / total), abs(k + 1 - (p + 1) * w / total))
               for s, w in share.items() for k, p in enumerate(places[s]) if p < slots)


def test_each_source_stays_within_one_block_of_its_share():
    chance = random.Random(3)
    cases = [{f"s{k}": chance.choice([1, 2, 7, 40, 200, chance.random()]) for k in range(chance.randint(1, 9))}
             for _ in range(30)]
    cases += [{"a": 1 / 3, "b": 2 / 3}, {"big": 0.5} | {f"s{k}": 0.0001 for k in range(5000)}]
    for share in cases:
        slots = 60_000
        blocks = {s: int(slots * w / sum(share.values())) + 2 for s, w in share.items()}
        assert furthest_off(share, schedule(share, blocks), slots) < 1 + 1e-6


def test_every_block_gets_its_own_slot():
    blocks = {"a": 5000, "b": 40, "c": 1, "d": 0, "e": 700}
    for share in (dict.fromkeys(blocks, 1.0), {"a": 0.0, "b": 3.0, "c": 0.1, "d": 1.0, "e": 0.0}):
        places = schedule(share, blocks)
        assert all(len(places.get(s, ())) == n for s, n in blocks.items())
        assert sorted(p for ps in places.values() for p in ps) == list(range(sum(blocks.values())))


def test_documents_are_mixed_and_kept(spark, documents):
    rows = [(k, "x" * 99, None, "big" if k % 4 else "small") for k in range(4000)]
    rows += [(None, None, None, None), (5, "", None, None), (5, "", None, "big")]
    docs = documents(rows).selectExpr("*", "1 as slot", "2 as volume", "3 as base")
    got = mix_sources(spark, docs, {"big": 1, "small": 1}, block_bytes=1000)
    assert got.count() == len(rows)
    order = [r["source"] for r in got.orderBy("slot", "source", "volume_before").collect()]
    for start in range(0, 1800, 60):
        assert abs(order[start:start + 60].count("small") - 20) <= 20
    assert abs(order[:1800].count("small") - order[:1800].count("big")) <= 20
    assert mix_sources(spark, docs.where("false")).collect() == []


def test_larger_corpora_have_larger_blocks(spark, documents, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_BLOCKS", 50)
    docs = documents([(k, "x" * 99, None, "big" if k % 4 else "small") for k in range(2000)])
    got = mix_sources(spark, docs, {"big": 1, "small": 1}, block_bytes=1000).collect()
    slots = {r["slot"] for r in got}
    assert len(got) == 2000 and len(slots) <= 52 and max(slots) < 52
    early = [r["source"] for r in got if r["slot"] < 24]
    assert abs(early.count("big") - early.count("small")) <= 2 * 2000 / 50
