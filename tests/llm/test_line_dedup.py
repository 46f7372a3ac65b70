"""Dropped lines against going through all lines one by one."""

from __future__ import annotations

import random

from fixturelens.llm.line_dedup import apply_keep_bitmaps, line_keep_bitmaps

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows):
    holders = {}
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    order = lambda doc_id: (doc_id is not None, doc_id or 0)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders.setdefault(key(line), set()).add(order(doc_id))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(holders.get(key(line), ())) < 3
                or max(holders[key(line)]) == order(doc_id)]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def test_equals_going_line_by_line(spark, documents):
    chance = random.Random(6)
    shared = [f"This LINE is shared number {k} é" for k in range(12)] + ["short", "", "x" * 19, "Ü" * 20]
    rows = []
    for k in range(150):
        lines = [chance.choice([chance.choice(shared), f"  own line of document {k} {j}"])
                 + chance.choice(["", " ", "\r", "\t "]) for j in range(chance.choice([1, 5, 150]))]
        rows.append((k, "\n".join(lines)))
    rows += [(None, shared[0]), (None, None), (900, None), (901, ""), (902, "\n\n"),
             *[(910 + k, f"{end}a line at a page's end{end}") for k, end in enumerate(["", "\f", "f", "F"])],
             *[(920 + k, "\fa second line of a page\f") for k in range(2)], (922, "a second line of a page"),
             *[(930 + k, "f" + "x" * 18 + "f") for k in range(3)],
             (3, shared[1]), rows[7], rows[7], (950, "\n".join(shared * 400))]
    docs = documents(rows).selectExpr("*", "1 as line", "2 as keep", "3 as row_key", "4 as lines")
    got = apply_keep_bitmaps(docs, line_keep_bitmaps(spark, docs)).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows)


def test_empty_table(spark, documents):
    docs = documents([])
    assert apply_keep_bitmaps(docs, line_keep_bitmaps(spark, docs)).collect() == []
