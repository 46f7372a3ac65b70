"""The similarity join against comparing every pair of small texts."""

from __future__ import annotations

import random
import re

from fixturelens.llm.similar_sets import similar_documents


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, (doc_id, _) in zip(group, rows):
        if doc_id is not None:
            least[g] = min(doc_id, least.get(g, doc_id))
    return sorted(((doc_id, len(s), least.get(g) if s else doc_id)
                   for (doc_id, _), s, g in zip(rows, sets, group)), key=str)


def test_components_equal_all_pairs(spark, documents):
    chance = random.Random(5)
    word = lambda: chance.choice("alpha Beta gamma delta épsilon zeta eta theta iota kappa".split()) \
        + str(chance.randrange(40))
    passage = [word() for _ in range(30)]
    rows = []
    for k in range(60):
        words = [word() for _ in range(chance.choice([3, 12, 60, 120]))]
        if k % 3 == 0:
            words[1:1] = passage
        rows.append((len(rows) + 100, " ".join(words)))
        for _ in range(chance.choice([0, 0, 2, 9])):
            near = list(words)
            for _ in range(chance.randrange(5)):
                near[chance.randrange(len(near))] = word()
            rows.append((len(rows) + 100, "\n ".join(near).upper()))
    # Odd rows: null and empty texts, null and repeated ids, a repeated row, one long text.
    rows += [(1, None), (2, ""), (3, " \t\n"), (None, rows[0][1]), (None, "only here"),
             (7, rows[5][1]), (7, "another text"), rows[9], rows[9],
             (8, " ".join(word() for _ in range(30_000)))]
    chance.shuffle(rows)
    got = similar_documents(spark, documents(rows))
    assert sorted([tuple(r)[:3] for r in got.collect()], key=str) == brute_force(rows)


def test_large_group_of_near_copies_is_one_component(spark, documents):
    base = [f"w{k}" for k in range(200)]
    rows = []
    for k in range(1500):
        words = list(base)
        words[k % 200] = f"x{k}"
        rows.append((k, " ".join(words)))
    got = similar_documents(spark, documents(rows)).select("component_id").distinct().collect()
    assert [r[0] for r in got] == [0]


def test_extra_columns_and_empty_table(spark, documents):
    docs = documents([(5, "one two three"), (4, "One Two  three")])
    for name in ("set_id", "component", "size", "row_key"):
        docs = docs.selectExpr("*", f"'x' as {name}")
    assert {tuple(r)[:3] for r in similar_documents(spark, docs).collect()} == {(5, 1, 4), (4, 1, 4)}
    assert similar_documents(spark, docs.where("false")).collect() == []
