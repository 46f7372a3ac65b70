"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from fixturelens.llm import spelling_variants
from fixturelens.llm.spelling_variants import group_spellings, letter_runs


def near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def brute_force(words):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 7 and n >= 2}
    forms, out = {}, []
    close = {w: [v for v in counts if near(w, v)] for w in counts}
    for w, n in counts.items():
        best = min(close[w], key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * n:
            forms[w] = best
    for w, n in counts.items():
        root = w
        while root in forms:
            root = forms[root]
        form = forms.get(w)
        out.append((w, form, root, n, len(close[w]), counts.get(form)))
    return sorted(out)


def made_up(chance):
    """Words with variants of variants; the spellings are made up."""
    words = []
    for _ in range(120):
        word = "".join(chance.choice("aeinrstéß÷") for _ in range(chance.choice([6, 7, 8, 9, 14])))
        n = chance.choice([2, 30, 400])
        words += [word] * n
        while n > 1 and chance.random() < 0.9:
            at = chance.randrange(len(word))
            word = word[:at] + chance.choice(["", "a", "ü", word[at] * 2]) + word[at + 1:]
            n = max(1, n // chance.choice([2, 10, 12]))
            words += [word] * n
    return words + [None, "", "x" * 9000, "x" * 9000, "x" * 9001, "x" * 9001, "x" * 8999]


def test_equals_all_pairs(spark, monkeypatch):
    words = made_up(random.Random(6))
    monkeypatch.setattr(spelling_variants, "BOX_WORDS", 20)
    monkeypatch.setattr(spelling_variants, "SAMPLE", 300)
    frame = spark.createDataFrame([(w, 1) for w in words], "word string, box int")
    got = group_spellings(spark, frame)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = brute_force(words)
    assert sum(r[1] is not None for r in want) > 20 and any(r[1] != r[2] for r in want if r[1])
    assert sorted(map(tuple, got.collect())) == want


def test_letter_runs(spark, documents):
    docs = documents([(1, "Straßen-STRASSEN ÀÉÎ÷àéî x1234567 sevenab"), (2, None), (None, "")])
    assert sorted(map(tuple, letter_runs(docs).collect())) == [
        (1, "sevenab"), (1, "strassen"), (1, "straßen"), (1, "ÀÉÎ÷àéî")]
    assert group_spellings(spark, letter_runs(docs.where("false"))).collect() == []
