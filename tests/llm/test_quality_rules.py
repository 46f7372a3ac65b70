"""Text counts against plain counting; the verdict doesn't depend on the order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa

from fixturelens.llm.quality_rules import COUNTS, RULES, cascade, judge_documents, text_counts


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    triples = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    times = Counter(triples)
    repeated = {k + j for k, t in enumerate(triples) if times[t] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def sample_texts():
    chance = random.Random(1)
    texts = [None, "", " \n\t", "\n\n", "one", "a b", "a\n a\na\n", "é b c é b c\n\n\x0bx"]
    for _ in range(200):
        size = chance.choice([2, 40, 300])
        texts.append("".join(chance.choice(
            ["ab", "Çé", "XY", "*", "#1", "the cat sat"]) + chance.choice(" \n \t")
            for _ in range(size)))
    prose = [f"{a}{b}" for a in ("run", "tree", "old", "wind") for b in ("ing", "s", "er", "ly", "")]
    texts += [" ".join(chance.choice(prose) for _ in range(150)) for _ in range(20)]
    return texts + ["word " * 100_000]


def test_counts_equal_plain_counting(spark, documents):
    texts = sample_texts()
    docs = documents([*enumerate(texts), (None, "x"), (3, "x")]).selectExpr("*", "1 as kept")
    got = {(r["doc_id"], r["n_words"]): r for r in judge_documents(docs).collect()}
    for k, text in enumerate(texts):
        expected = plain_counts(text)
        row = got[k, expected[0]]
        assert tuple(row[c] for c in COUNTS) == expected, text
        failed = expected[0] < 50 or 100 * expected[4] > 50 * expected[0]
        assert row["base_failed"] == failed and not (failed and row["kept"])
    assert judge_documents(docs.where("false")).collect() == []


def test_order_of_rules_changes_nothing():
    texts = pa.array(sample_texts())
    counts, everything = text_counts(texts), np.ones(len(texts), bool)
    verdicts = {cascade(texts, counts, everything, list(order)).tobytes()
                for order in list(permutations(RULES))[::97]}
    assert len(verdicts) == 1


def test_prose_stays_and_junk_goes(spark, documents):
    chance = random.Random(2)
    words = [f"{a}{b}" for a in ("run", "tree", "old", "wind", "für") for b in ("ing", "s", "er")]
    prose = [chance.choice(words) for _ in range(300)]
    rows = [(1, " ".join(prose)), (2, " ".join(w + "***" for w in prose)),
            (3, " ".join(prose).upper()), (4, " ".join("12,5" if k % 2 else w
                                                       for k, w in enumerate(prose)))]
    assert {r["doc_id"] for r in judge_documents(documents(rows)).collect() if r["kept"]} == {1}
