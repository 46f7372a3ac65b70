"""Reject low-quality documents by a cascade of rules, the most telling first.

A document is kept if no rule rejects it, so the order of the rules changes
only the time they take.  Every task runs all rules on its first documents,
times them and counts what they reject; from then on it runs them by rejections
per second, each only on the documents that the rules before it let through.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fixturelens.llm.text import (bytes_of, hashes_between, mixed, portions, windows, word_hashes,
                                  words_of)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VERDICT = ("doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
           + ", base_failed boolean, kept boolean")

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
# Letters; the bytes of characters outside ASCII count as such.
_LETTER = np.arange(256) > 127
_LETTER[65:91] = _LETTER[97:123] = True


def _per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many flags are set between each edge and the next."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[edges[1:]] - sums[edges[:-1]]


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Per text: words, their characters, symbols, repeated lines and words.

    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` the words that lie in a window of three words found
    more than once.  A null text has none of anything.
    """
    words = words_of(texts)
    data, first = words.data, words.first
    word = np.zeros(len(data) + 1, np.int8)
    np.add.at(word, words.starts, 1)
    np.add.at(word, words.ends, -1)
    inside = np.cumsum(word[:-1], dtype=np.int8).astype(bool)

    lines = np.union1d(np.flatnonzero(data == 10) + 1, words.offsets[:-1])
    ends = np.append(lines[1:], len(data))
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, lines)
    lines, ends = lines[filled], ends[filled]
    ends = ends - (data[ends - 1] == 10)
    owner = np.searchsorted(words.offsets, lines, side="right") - 1
    _, new = np.unique(hashes_between(data, lines, ends) + mixed(owner.astype(np.uint64)),
                       return_index=True)
    n_lines = np.bincount(owner, minlength=len(texts))

    triples = windows(word_hashes(words, lower=False), 3)
    owner_of_word = np.repeat(np.arange(len(texts)), np.diff(first))
    whole = np.flatnonzero(owner_of_word[:-2] == owner_of_word[2:])
    _, which, times = np.unique(
        triples[whole] + mixed(owner_of_word[whole].astype(np.uint64)),
        return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words.starts), bool)
    for k in range(3):
        repeated[whole[times[which] > 1] + k] = True
    return {
        "n_words": np.diff(first),
        "word_chars": _per_text(inside & ((data & 0xC0) != 0x80), words.offsets),
        "n_symbols": _per_text(_SYMBOL[data], words.offsets),
        "n_dup_lines": n_lines - np.bincount(owner[new], minlength=len(texts)),
        "n_repeat_words": _per_text(repeated, first),
        "n_lines": n_lines,
    }


def many_symbols(texts: pa.Array, n: dict[str, np.ndarray]) -> np.ndarray:
    """More than one symbol to ten words."""
    return 10 * n["n_symbols"] > n["n_words"]


def odd_word_length(texts: pa.Array, n: dict[str, np.ndarray]) -> np.ndarray:
    """Mean word length below 2.5 or above 12 characters."""
    return (2 * n["word_chars"] < 5 * n["n_words"]) | (n["word_chars"] > 12 * n["n_words"])


def repeated_lines(texts: pa.Array, n: dict[str, np.ndarray]) -> np.ndarray:
    """More than half of the lines repeat an earlier one."""
    return 2 * n["n_dup_lines"] > n["n_lines"]


def shouting(texts: pa.Array, n: dict[str, np.ndarray]) -> np.ndarray:
    """More than half of the letters are capitals."""
    data, offsets = bytes_of(texts)
    return 2 * _per_text(_UPPER[data], offsets) > _per_text(_LETTER[data], offsets)


def few_real_words(texts: pa.Array, n: dict[str, np.ndarray]) -> np.ndarray:
    """Less than 70 % of the words have a letter."""
    words = words_of(texts)
    letters = np.concatenate([[0], np.cumsum(_LETTER[words.data], dtype=np.int64)])
    return 10 * _per_text(letters[words.ends] > letters[words.starts], words.first) \
        < 7 * n["n_words"]


def squeezable(texts: pa.Array, n: dict[str, np.ndarray]) -> np.ndarray:
    """The text compresses to less than a tenth of its size."""
    data, offsets = bytes_of(texts)
    return np.array([10 * len(zlib.compress(data[a:b], 1)) < b - a
                     for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], bool)


RULES = [many_symbols, odd_word_length, repeated_lines, shouting, few_real_words, squeezable]


def cascade(texts: pa.Array, counts: dict[str, np.ndarray], kept: np.ndarray,
            rules: list[Callable]) -> np.ndarray:
    """Which of the ``kept`` texts no rule rejects, each rule seeing only survivors."""
    rows = np.flatnonzero(kept)
    for rule in rules:
        if len(rows):
            rejected = rule(texts.take(pa.array(rows)), {k: v[rows] for k, v in counts.items()})
            rows = rows[~rejected]
    kept = np.zeros(len(texts), bool)
    kept[rows] = True
    return kept


def by_worth(texts: pa.Array, counts: dict[str, np.ndarray], kept: np.ndarray,
             rules: list[Callable]) -> list[Callable]:
    """The rules by how many of these texts each rejects per second."""
    rows = np.flatnonzero(kept)
    texts, counts = texts.take(pa.array(rows)), {k: v[rows] for k, v in counts.items()}
    worth = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = int(rule(texts, counts).sum())
        worth[rule] = (rejected + 0.5) / (time.perf_counter() - began + 1e-6)
    return sorted(rules, key=worth.get, reverse=True)


def judge_documents(docs: DataFrame, rules: list[Callable] = RULES, min_words: int = 50,
                    repeat_percent: int = 50, carry: tuple[str, ...] = ()) -> DataFrame:
    """Count and judge every row of ``docs`` (doc_id, text and any others).

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``repeat_percent`` percent of them in repeated windows.  ``kept``: neither
    that nor any rule rejects the document.  Null and empty texts have no words
    and fail.  Returns doc_id, the counts, both verdicts and, as the struct
    ``row``, the columns named by ``carry``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = None
        for part in portions(batches, "text"):
            texts = part.column("text")
            counts = text_counts(texts)
            failed = (counts["n_words"] < min_words) | (
                100 * counts["n_repeat_words"] > repeat_percent * counts["n_words"])
            if order is None and not failed.all():
                order = by_worth(texts, counts, ~failed, rules)
            kept = cascade(texts, counts, ~failed, order or rules)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"),
                 *(pa.array(counts[c], pa.int64()) for c in COUNTS),
                 pa.array(failed), pa.array(kept), *part.columns[2:]],
                ["doc_id", *COUNTS, "base_failed", "kept", *part.schema.names[2:]])
    row = [F.struct(*carry).alias("row")] if carry else []
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *row)
    schema = T.StructType.fromDDL(VERDICT)
    return docs.mapInArrow(run, T.StructType(schema.fields + docs.schema.fields[2:]))
