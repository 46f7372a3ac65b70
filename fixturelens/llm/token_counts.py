"""Token counts of documents under a SentencePiece model, by its own merges.

No token reaches across the start of a new run of spaces or a line break, so a
text's count is the sum over the stretches between them.  Each distinct stretch,
mostly a word, is tokenized once per worker.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturelens.llm.text import bytes_of, hashes_between, portions, words_of

# Stands for a space in pieces.
SPACE_MARK = "▁"
# Distinct stretches whose counts a worker keeps at a time.
KEPT_STRETCHES = 1_000_000

_known = {}


def load_tokenizer(model_file: str):
    """The model, and whether texts can be cut before spaces and line breaks."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_file)
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return model, model.normalize(" a  b\n ") == "▁▁a▁▁b\n▁" and not any(
        SPACE_MARK in piece.lstrip(SPACE_MARK) or "\n" in piece for piece in pieces)


def stretch_counts(stretches: list[str], model) -> list[int]:
    """Tokens of stretches that begin with a space or a line break."""
    # The model puts a space before what it is given; before a line break it is a token of its own.
    found = model.encode([s[1:] if s[0] == " " else s for s in stretches], num_threads=1)
    return [1 if s == " " else len(ids) - (s[0] == "\n") for s, ids in zip(stretches, found)]


def _text_counts(texts: pa.Array, model, known: dict[int, int]) -> np.ndarray:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    data, offsets = bytes_of(pc.binary_join_element_wise(
        pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
    starts = data == 10
    # 0x81 may end a space mark in the text, which can merge with the spaces after it.
    starts[1:] |= (data[1:] == 32) & (data[:-1] != 32) & (data[:-1] != 0x81)
    starts[offsets[:-1]] = True
    starts = np.flatnonzero(starts)
    ends = np.append(starts[1:], len(data))
    keys, first, which = np.unique(hashes_between(data, starts, ends), return_index=True,
                                   return_inverse=True)
    keys, raw = keys.tolist(), data.tobytes()
    if len(known) > KEPT_STRETCHES:
        known.clear()
    new = [(key, raw[starts[i]:ends[i]].decode()) for key, i in zip(keys, first) if key not in known]
    known.update(zip((key for key, _ in new), stretch_counts([s for _, s in new], model)))
    counts = np.array([known[key] for key in keys], np.int64)[which]
    sums = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]
    return np.where(np.diff(offsets) > 1, np.diff(sums), 0)


def documents_token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_words and n_tokens of every whole text of ``docs`` (doc_id, text).

    Words are split at ASCII white space; ``n_tokens`` is what the model makes of
    the whole text, white space included.  A null or empty text has no tokens.
    ``model_file`` must be readable by every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_file not in _known:
            _known[model_file] = (*load_tokenizer(model_file), {})
        model, separable, known = _known[model_file]
        for part in portions(batches, "text"):
            texts = part.column("text")
            counts = _text_counts(texts, model, known) if separable else [
                len(model.encode(text.as_py() or "")) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(words_of(texts).first), pa.int64()),
                 pa.array(counts, pa.int64())], ["doc_id", "n_words", "n_tokens"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_words long, n_tokens long")
