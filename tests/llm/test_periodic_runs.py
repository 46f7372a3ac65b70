"""Periodic runs against trying every period at every place."""

from __future__ import annotations

import random

import numpy as np

from fixturelens.llm.periodic_runs import Transform, collapse_runs, find_runs


def brute_force(words):
    """(start, length, period) of all runs of 24 words and three periods, by start and period."""
    runs, n = {}, len(words)
    for period in range(1, n // 3 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                runs.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, length, p) for (s, length), p in runs.items()), key=lambda r: (r[0], r[2]))


def made_up(chance, size):
    """Words with runs of many periods, nested runs, broken runs and runs side by side."""
    words = []
    while len(words) < size:
        unit = [chance.choice("abc") for _ in range(chance.choice([1, 2, 3, 5, 8, 13, 30, 64, 90]))]
        if chance.random() < 0.4:
            unit = unit[:3] * chance.randrange(1, 12) + unit
        words += (unit * 9)[:int(len(unit) * chance.uniform(0.5, 6))]
        if chance.random() < 0.3:
            words.append("x")
    return words


def test_equals_brute_force(spark, documents):
    chance = random.Random(8)
    texts = [made_up(chance, n) for n in [0, 5, 23, 24, 25, 60] + [150] * 30 + [700] * 12 + [3000]]
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)]
    got = {r.doc_id: r for r in collapse_runs(documents(rows)).collect()}
    assert len(got) == len(texts)
    for k, words in enumerate(texts):
        runs = brute_force(words)
        assert [tuple(r) for r in got[k].runs] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert got[k].text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_odd_rows(spark, documents):
    long = " ".join(f"w{k % 40_000}" for k in range(130_000))
    rows = [(1, None), (2, ""), (3, " \n"), (None, "ha " * 24), (None, "ha " * 24), (4, "ha " * 23),
            (5, "ha\tHa " * 30), (6, long)]
    docs = documents(rows).selectExpr("*", "'x' as runs")
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], len(r.text.split()))
                  for r in collapse_runs(docs).collect()), key=str)
    assert got == sorted([
        (1, [], 0), (2, [], 0), (3, [], 0), (None, [(0, 24, 1)], 1), (None, [(0, 24, 1)], 1),
        (4, [], 23), (5, [(0, 60, 2)], 2), (6, [(0, 130_000, 40_000)], 40_000)], key=str)
    assert collapse_runs(docs.where("false")).collect() == []


def test_period_beyond_the_short_transform():
    unit = np.random.default_rng(2).integers(0, 1 << 31, 70_000).astype(np.uint64)
    values = np.concatenate([unit[:500], np.tile(unit, 3), unit[:100], unit[5:9]])
    assert find_runs(values, np.array([0, len(values)])).tolist() == [[500, 210_600, 70_000]]


def test_transform_is_its_own_check():
    chance = np.random.default_rng(1)
    for size in (2, 64, 1 << 16, 1 << 17):
        transform = Transform(size)
        x = chance.integers(0, transform.prime, (size, 2)).astype(transform.kind)
        back = transform.backward(transform.forward(x)).astype(object)
        assert ((back - x.astype(object) * size) % transform.prime == 0).all()
