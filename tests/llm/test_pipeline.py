"""Each pipeline stage on small rows with planted cases."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline as pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, documents):
    chance = random.Random(9)
    syllables = "ta lo mi ren su ka del vor".split()
    prose = lambda n: [chance.choice(syllables) + chance.choice(syllables) for _ in range(n)]
    item = prose(30)
    rows = [(k, " ".join(prose(120)), "en", f"s{k % 3}", 1) for k in range(60)]
    near = rows[5][1].split()
    near[3] = "other"
    rows += [(100, " ".join(near), None, None, None), (101, rows[6][1], "en", "s1", 1), rows[7],
             (102, " ".join(prose(50) + item + prose(50)), "en", "s0", 1),
             (103, "*** " * 200, "en", "s0", 1), (104, None, None, None, None), (None, "", "", "", 0),
             (None, " ".join(prose(90)), None, None, None)]
    root = tempfile.mkdtemp(dir="/tmp")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(
        f"{root}/benchmark.parquet")
    documents(rows).selectExpr("*", "1 as row_key", "2 as place").write.parquet(
        f"{root}/documents.parquet")
    got = pipeline.run(spark, root).collect()
    assert sorted(r["doc_id"] for r in got if r["doc_id"] is not None) == list(range(60))
    assert len(got) == 61 and {r["shard"] for r in got} <= set(range(24))
    order = [r["source"] for r in sorted(got, key=lambda r: (r["shard"], r["slot"]))]
    assert set(order) == {"s0", "s1", "s2", None}


def test_stages_take_an_empty_table(spark, documents):
    root = tempfile.mkdtemp(dir="/tmp")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    docs = documents([])
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, root).collect() == []
