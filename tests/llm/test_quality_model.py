"""The language model's probabilities, and its verdict on held-out texts."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from fixturelens.llm import quality_model
from fixturelens.llm.quality_model import BITS, END, START, Shard, classify_documents, shards, train

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def prose(chance, words):
    return " ".join("".join(chance.choice(["ta", "lo", "mi", "ren", "su", "é"])
                            for _ in range(chance.randint(1, 4))) for _ in range(words))


def trained_shards(model):
    return [(first, last, Shard(model.order, model.cuts, model.singles, grams, counts))
            for first, last, grams, counts in shards(model)]


def test_probabilities_after_any_context_sum_to_one(spark, documents, monkeypatch):
    chance = random.Random(1)
    texts = [prose(chance, 80) for _ in range(20)]
    model = train(spark, documents([*enumerate(texts)]), MODEL)
    tokens = SentencePieceProcessor(model_file=MODEL)
    a, b, c = tokens.encode(texts[0])[:3]
    contexts = [START << BITS | START, START << BITS | a, a << BITS | b, b << BITS | c, 999 << BITS | 998]
    monkeypatch.setattr(quality_model, "SHARD_GRAMS", 300)
    parts = trained_shards(model)
    assert len(parts) > 2
    for context in contexts:
        piece = context & ((1 << BITS) - 1)
        shard = next(s for first, last, s in parts if first <= piece <= last)
        grams = (context << BITS) + np.arange(tokens.get_piece_size())
        assert shard.probabilities(grams)[0].sum() == pytest.approx(1.0, abs=1e-5)


def plain_perplexity(training, text, tokens):
    """Interpolated modified Kneser-Ney of pieces, by dictionaries."""
    def pieces(words):
        return [START, START, *[p for w in words.split() for p in tokens.encode(w)], END]
    levels = {3: Counter(tuple(row[k:k + 3]) for row in map(pieces, training) for k in range(len(row) - 2))}
    for size in (2, 1):
        levels[size] = Counter(gram[1:] for gram in levels[size + 1])

    def cut(size, n):
        n1, n2, n3, n4 = (sum(c == k for c in levels[size].values()) for k in (1, 2, 3, 4))
        share = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
        k, a, b = [(1, n1, n2), (2, n2, n3), (3, n3, n4)][min(n, 3) - 1]
        return min(max(k - (k + 1) * share * b / a, 0.1), k - 0.1) if a and b else k / 2
    cuts = {(size, n): cut(size, n) for size in levels for n in (1, 2, 3)}
    after = {size: defaultdict(list) for size in levels}
    for size, counts in levels.items():
        for gram, n in counts.items():
            after[size][gram[:-1]].append(n)

    def probability(gram):
        if not gram:
            return 1 / tokens.get_piece_size()
        size, seen = len(gram), after[len(gram)][gram[:-1]]
        if not seen:
            return probability(gram[1:])
        n, taken = levels[size][gram], sum(cuts[size, min(k, 3)] for k in seen)
        own = n - cuts[size, min(n, 3)] if n else 0
        return (own + taken * probability(gram[1:])) / sum(seen)
    row = pieces(text)
    logs = [math.log(probability(tuple(row[k:k + 3]))) for k in range(len(row) - 2)]
    return math.exp(-sum(logs) / len(logs))


@pytest.mark.parametrize("shard_grams", [1 << 23, 200])
def test_perplexities_equal_a_plain_model(spark, documents, monkeypatch, shard_grams):
    monkeypatch.setattr(quality_model, "SHARD_GRAMS", shard_grams)
    chance = random.Random(11)
    texts = [prose(chance, chance.randint(1, 60)) for _ in range(40)] + ["x", "ta ta ta ta"]
    docs = documents([*enumerate(texts), (41, texts[41])])
    trusted = spark.range(25).selectExpr("id as doc_id")
    got = classify_documents(spark, docs, trusted, MODEL).collect()
    assert len(got) == 43
    tokens = SentencePieceProcessor(model_file=MODEL)
    for row in got:
        expected = plain_perplexity(texts[:25], texts[row["doc_id"]], tokens)
        assert row["perplexity"] == pytest.approx(expected, rel=1e-5)


def test_scrambled_words_are_less_likely(spark, documents):
    chance = random.Random(5)
    sentences = [prose(chance, 12) for _ in range(30)]
    texts = [" ".join(chance.sample(sentences, 10)) for _ in range(80)]
    words = texts[70].split()
    chance.shuffle(words)
    docs = documents([*enumerate(texts), (900, " ".join(words))])
    trusted = spark.range(70).selectExpr("id as doc_id")
    got = {r["doc_id"]: r for r in classify_documents(spark, docs, trusted, MODEL).collect()}
    assert got[70]["kept"] and not got[900]["kept"]
    assert got[900]["perplexity"] > 2 * got[70]["perplexity"]


def test_limits_cover_trusted_documents_beyond_the_training_sample(spark, documents, monkeypatch):
    monkeypatch.setattr(quality_model, "BROADCAST_IDS", 10)
    chance = random.Random(7)
    texts = [prose(chance, 40) for _ in range(40)]
    docs = documents([(k, text, f"l{k}") for k, text in enumerate(texts)])
    got = classify_documents(spark, docs, docs.select("doc_id"), MODEL).collect()
    # Each language has one trusted document, whose perplexity is its limit.
    assert len({r["max_perplexity"] for r in got}) == 40
    # All of them are trained on, however many there are.
    tokens = SentencePieceProcessor(model_file=MODEL)
    for row in got:
        assert row["perplexity"] == pytest.approx(plain_perplexity(texts, texts[row["doc_id"]], tokens), rel=1e-5)


def test_held_out_texts_are_told_apart(spark, documents):
    chance = random.Random(2)
    good = [(k, prose(chance, 60), "xx" if k % 2 else None) for k in range(120)]
    junk = [(500 + k, " ".join(chance.choice("QZ#*9kw") * 4 for _ in range(60)), "xx") for k in range(40)]
    odd = [(None, good[0][1], "yy"), (900, None, "xx"), (901, " \n", None), good[3], (902, "t" * 50_000)]
    docs = documents(good + junk + odd).selectExpr("*", "1 as kept", "2 as of", "3 as perplexity")
    trusted = spark.createDataFrame([(k,) for k in range(60)] + [(None,)], "doc_id long")
    got = classify_documents(spark, docs, trusted, MODEL).collect()
    assert len(got) == len(good + junk + odd)
    kept = {r["doc_id"] for r in got if r["kept"]}
    assert len(kept & set(range(60, 120))) >= 57 and not kept & set(range(500, 540))
    assert not kept & {900, 901} and None in kept


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "doc_id long")
    assert classify_documents(spark, documents([]), none, MODEL).collect() == []
    assert len(classify_documents(spark, documents([(1, "a b")]), none, MODEL).collect()) == 1
