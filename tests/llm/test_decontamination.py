"""Leaked items against comparing every document with every item."""

from __future__ import annotations

import random

import pytest

from fixturelens.llm import decontamination
from fixturelens.llm.decontamination import leaked_items
from test_similar_sets import shingles


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_equals_all_pairs(spark, documents, monkeypatch, broadcast_rows):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", broadcast_rows)
    chance = random.Random(8)
    word = lambda: chance.choice("alpha Beta gamma délta".split()) + str(chance.randrange(50))
    items = [(k, " ".join(word() for _ in range(chance.choice([1, 2, 4, 5, 9, 15, 60])))) for k in range(30)]
    items += [(50, None), (51, ""), (None, "a null id of an item here"), items[4], items[4],
              (items[4][0], "another text under the same id now")]
    rows = []
    for k in range(120):
        words = [word() for _ in range(chance.choice([0, 3, 20, 300]))]
        leak = (chance.choice(items)[1] or "").upper().split()
        for _ in range(chance.choice([0, 0, 1, 3])):
            if leak:
                leak[chance.randrange(len(leak))] = word()
        words[len(words) // 2:len(words) // 2] = leak if k % 2 else []
        rows.append((k, chance.choice([" ", "\n", " \t "]).join(words)))
    rows += [(None, items[3][1]), (200, None), (5, items[3][1]), rows[1], rows[1],
             (201, " ".join([word() for _ in range(30_000)] + [items[6][1]]))]
    expected = set()
    for doc_id, text in rows:
        for item_id, item in items:
            size = min(5, len((item or "").split()) or 5)
            own, wanted = shingles(text, size), shingles(item, size)
            if wanted and 100 * len(wanted & own) >= 75 * len(wanted):
                expected.add((doc_id, item_id, len(wanted), len(wanted & own)))
    docs = documents(rows).selectExpr("*", "1 as hash", "2 as item_id")
    table = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as doc_id")
    got = leaked_items(spark, docs, table).drop("row_key").collect()
    assert {tuple(r) for r in got} == expected and expected


def test_empty_tables(spark, documents):
    table = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    docs = documents([(1, "one two three four five six")])
    assert leaked_items(spark, docs, table).count() == 1
    assert leaked_items(spark, docs.where("false"), table).count() == 0
    assert leaked_items(spark, docs, table.where("false")).count() == 0
