"""Token counts against the model's own tokenization of each whole text."""

from __future__ import annotations

import os
import random
import re

from sentencepiece import SentencePieceProcessor

from fixturelens.llm.token_counts import documents_token_counts, load_tokenizer

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_the_tokenizer(spark, documents):
    tokenizer = SentencePieceProcessor(model_file=MODEL)
    assert load_tokenizer(MODEL)[1]
    chance = random.Random(4)
    texts = [None, "", " \n", "Hello, world!", "naïve Übung 中文字 🙂 x\x01y", "a" * 3000, " ", "  ", "\n",
             "\n\n a", "x \n  y", "end;\r\n\tnext", "a▁ b ▁ c▁", " lead", "trail  "]
    texts += [chance.choice(["", " "]).join(
        "".join(chance.choice(["th", "er", "ing", "é", "B", "q", "0", ",", " ", "\n", "\t", "\r", "▁"])
                for _ in range(chance.randint(1, 9))) for _ in range(40)) for _ in range(30)]
    texts += [" ".join("".join(chance.choice(["th", "er", "ing", "é", "B", "q", "0", ","])
                               for _ in range(chance.randint(1, 9))) for _ in range(40))
              for _ in range(30)]
    docs = documents([*enumerate(texts), (None, "x"), (1, "x")]).selectExpr("*", "1 as n_tokens")
    got = {r["doc_id"]: r for r in documents_token_counts(docs, MODEL).collect() if r["doc_id"] != 1}
    for k, text in enumerate(texts):
        if k != 1:
            assert got[k]["n_words"] == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
            assert got[k]["n_tokens"] == len(tokenizer.encode(text or "")), text
    assert documents_token_counts(docs.where("false"), MODEL).collect() == []
