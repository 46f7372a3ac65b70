"""Token records: exact round trip against encoding each text on its own."""

from __future__ import annotations

import os
import struct
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fixturelens.llm import token_records
from fixturelens.llm.token_records import encode_texts, read_token_records, write_token_records

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip_in_id_order(spark, documents):
    texts = ["Hello, world! It's (quite) fine...", None, "", "  \n\t ", "a,b;c don't", "é, ñandú! ΑΣ.a",
             "x<|endoftext|>y <|ENDOFTEXT|> 12,5% éa b　c", "ab" * 9000, "a-b--c_d 'tis we'll,",
             "≤a,̸b ,ä. I'm 'S"]
    rows = [(90 - k, text) for k, text in enumerate(texts)] + [(None, "no id"), (7, "x"), (7, "x")]
    folder = tempfile.mkdtemp(dir="/tmp") + "/records"
    docs = documents(rows).selectExpr("*", "1 as start", "2 as ids")
    files = write_token_records(spark, docs, folder, WORDS, 2)
    got = sorted(read_token_records(spark, folder, files).collect(), key=lambda r: r["start"])
    tokenizer, start = Tokenizer.from_file(WORDS), 0
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    for row, (doc_id, text) in zip(got, expected, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"]) == (doc_id, start)
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids, text
        start += len(ids)
    # The index leads to each record.
    for name, records, _ in files:
        offsets = np.fromfile(f"{folder}/{name}.index", "<u8")
        data = open(f"{folder}/{name}.records", "rb").read()
        assert len(offsets) == records
        sizes = [struct.unpack_from("<Q", data, int(at))[0] + 16 for at in offsets]
        assert [0, *np.cumsum(sizes)] == [*offsets, len(data)]
        damaged = bytearray(data)
        damaged[-5] ^= 1
        open(f"{folder}/{name}.records", "wb").write(damaged)
    with pytest.raises(Exception, match="damaged record"):
        read_token_records(spark, folder, files).collect()


def test_empty_table(spark, documents):
    folder = tempfile.mkdtemp(dir="/tmp") + "/records"
    files = write_token_records(spark, documents([]), folder, WORDS, 2)
    assert read_token_records(spark, folder, files).collect() == []


def test_ids_above_16_bits(spark, documents):
    folder = tempfile.mkdtemp(dir="/tmp") + "/records"
    files = write_token_records(spark, documents([(1, "hello there"), (2, None)]), folder, WORDS, 70_000)
    got = sorted(read_token_records(spark, folder, files).collect())
    hello = Tokenizer.from_file(WORDS).encode("hello there", add_special_tokens=False).ids
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in got] == [[*hello, 70_000], [70_000]]
    assert [r["start"] for r in got] == [0, len(hello) + 1]


def test_words_are_encoded_once_until_too_many_are_kept(monkeypatch):
    """Portions that share words, some of them known from before."""
    encoded, word_ids = [], token_records._word_ids

    def counted(data, starts, ends, *rest):
        encoded.append(len(starts))
        return word_ids(data, starts, ends, *rest)
    monkeypatch.setattr(token_records, "_word_ids", counted)
    monkeypatch.setattr(token_records, "KEPT_WORDS", 4)
    monkeypatch.setattr(token_records, "_encoders", {})
    tokenizer = Tokenizer.from_file(WORDS)
    for texts in (["home draw", "away home"], ["draw été 12 away", ""], ["été home"]):
        ids, at = encode_texts(pa.array(texts), WORDS)
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoded == [3, 2, 2]
