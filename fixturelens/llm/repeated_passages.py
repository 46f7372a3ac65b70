"""Remove passages of 13 words and more that an earlier document already has.

Every window of 13 words is named by its anchor: the four words in it with the
smallest hash.  Equal windows have equal anchors, and neighbouring windows
mostly share theirs, so a text falls into short stretches with one anchor each.

1. Each anchor is counted.  Stretches whose anchor no other document has can't
   repeat anything and go no further; neither do exact copies of a text.
2. The others are dealt by anchor to shards.  A shard builds a compressed index
   of its stretches (``fm_index``), streams the stretches through it backwards,
   and finds for each window the earliest document that has it.
3. Where a shard was split because one anchor is very common, the parts'
   findings are merged per window.  Each document gets the list of windows that
   it is the first to have, and loses the words covered by any other.

Windows are compared by 64-bit hashes, words within a shard by 32 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturelens.llm.fm_index import FmIndex
from fixturelens.llm.text import (Words, joined_words, mixed, portions, windows, word_hashes,
                                  words_of)

WINDOW = 13
ANCHOR = 4
#: Words of the distinct stretches that are indexed at a time.
SHARD_WORDS = 1 << 19

_SPAN = WINDOW - ANCHOR + 1  # anchors of a window; also the most windows of a stretch
_EVEN = np.uint64(2**64 - 2)  # anchors are even: the last bit marks shared ones


def _codes(words: Words) -> np.ndarray:
    """A number of 32 bits for each word, never 0."""
    return np.maximum(word_hashes(words, lower=False) >> np.uint64(32), np.uint64(1))


def _anchors(words: Words, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows as (start, text) and their anchors."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    count = max(0, len(codes) - WINDOW + 1)
    start = np.flatnonzero(text[:count] == text[len(codes) - count:])
    low = windows(codes, ANCHOR)
    width = 1
    while width < _SPAN:  # smallest of the next ``width`` hashes, doubled each time
        step = min(width, _SPAN - width)
        low = np.minimum(low[:len(low) - step], low[step:])
        width += step
    return start, text[start], low[start] & _EVEN


def _listed(rows: np.ndarray, values: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Whether the list of the row holds the value."""
    held = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    salt = mixed(np.arange(1, len(lists) + 1, dtype=np.uint64))
    held = np.sort(held ^ np.repeat(salt, lengths))
    if not len(held):
        return np.zeros(len(values), bool)
    values = values ^ salt[rows]
    return held[np.minimum(np.searchsorted(held, values), len(held) - 1)] == values


def _count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for batch in batches for p in portions([batch], "text")):
        words = words_of(part["text"])
        _, text, anchor = _anchors(words, _codes(words))
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
        long = np.flatnonzero(np.diff(words.first) >= WINDOW)
        whole = part["text_hash"].to_numpy().view(np.uint64)[long] & _EVEN
        docs = part["doc"].to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([anchor[new], whole]).view(np.int64)),
             pa.array(docs[np.concatenate([text[new], long])])], ["anchor", "doc"])


def _repeatable_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches whose anchor other documents have too, from the first of equal texts."""
    for part in (p for batch in batches for p in portions([batch], "text")):
        words = words_of(part["text"])
        codes = _codes(words)
        start, text, anchor = _anchors(words, codes)
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
        run = np.flatnonzero(new)
        place = np.arange(len(anchor)) - np.repeat(run, np.diff(np.append(run, len(anchor))))
        first = np.flatnonzero(place % _SPAN == 0)
        length = np.diff(np.append(first, len(anchor))) + WINDOW - 1
        start, text, anchor = start[first], text[first], anchor[first]
        alone = _listed(text, anchor, part["first"])
        lead = _listed(text, anchor | np.uint64(1), part["first"])
        original = _original(part)[text]
        sent = np.flatnonzero(original & ~alone)
        held = codes.astype("<u4").tobytes()
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor[sent].view(np.int64)),
             pa.array(part["doc"].to_numpy()[text[sent]]), pa.array(lead[sent]),
             pa.array([held[4 * a:4 * (a + n)] for a, n in
                       zip(start[sent].tolist(), length[sent].tolist())], pa.binary())],
            ["anchor", "doc", "lead", "words"])


def _original(part: pa.RecordBatch) -> np.ndarray:
    """Whether no earlier document has the whole text."""
    whole = part["text_hash"].to_numpy().view(np.uint64) & _EVEN
    rows = np.arange(len(whole))
    return (_listed(rows, whole, part["first"])
            | _listed(rows, whole | np.uint64(1), part["first"]))


def _first_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the stretches that arrive, a shard at a time, and search them."""
    shard, size = {}, 0
    for batch in batches:
        for doc, lead, words in zip(*(batch[c].to_pylist() for c in ("doc", "lead", "words"))):
            known = shard.get(words)
            if known is None:
                size += len(words) // 4 + 1
            if known is None or doc < known[0]:
                shard[words] = (doc, lead)
            if size > SHARD_WORDS:
                yield _search(shard)
                shard, size = {}, 0
    if shard:
        yield _search(shard)


def _search(shard: dict[bytes, tuple[int, bool]]) -> pa.RecordBatch:
    """Windows that no earlier document in the shard has, with their document."""
    stretches = sorted(shard, key=len, reverse=True)
    codes = np.frombuffer(b"\0\0\0\0".join(stretches) + b"\0\0\0\0", "<u4").astype(np.int64)
    lengths = np.array([len(s) // 4 for s in stretches])
    starts = np.cumsum(lengths + 1) - lengths - 1
    docs = np.array([shard[s][0] for s in stretches], np.int64)
    leads = np.array([shard[s][1] for s in stretches])
    index = FmIndex(codes, WINDOW)
    by_row = np.repeat(docs, lengths + 1)[index.rows]
    edge = np.flatnonzero(np.diff(index.sequence[index.rows], prepend=-1))
    earliest = np.minimum.reduceat(by_row, edge)  # by sequence of 13 words

    # The first document with an anchor has nothing to look up.
    found, owner = [], []
    for k in np.flatnonzero(leads).tolist():
        found.append(np.arange(starts[k], starts[k] + lengths[k] - WINDOW + 1))
        owner.append(np.full(len(found[-1]), k))
    asking = np.flatnonzero(~leads)
    for k in (asking[i:i + 4096] for i in range(0, len(asking), 4096)):
        rows = np.stack([np.zeros(len(k), np.int64), np.full(len(k), len(codes))])
        for step in range(int(lengths[k[0]])):
            k = k[:np.searchsorted(-lengths[k], -step)]  # longer than ``step``
            at = starts[k] + lengths[k] - 1 - step
            rows = index.extend(index.numbers[at], rows[:, :len(k)])
            if step >= WINDOW - 1:
                own = earliest[index.sequence[index.rows[rows[0]]]] == docs[k]
                found.append(at[own])
                owner.append(k[own])
                rows = index.shorten(rows)
    found, owner = np.concatenate(found), np.concatenate(owner)
    return pa.RecordBatch.from_arrays(
        [pa.array(windows(codes.view(np.uint64), WINDOW)[found].view(np.int64)),
         pa.array(docs[owner]), pa.array(docs[owner], mask=~leads[owner])],
        ["window", "doc", "lead"])


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for batch in batches for p in portions([batch], "text")):
        words = words_of(part["text"])
        codes = _codes(words)
        start, text, anchor = _anchors(words, codes)
        new = (_listed(text, anchor, part["first"])
               | _listed(text, anchor | np.uint64(1), part["first"])
               | _listed(text, windows(codes, WINDOW)[start], part["windows"]))
        repeated = start[~(new & _original(part)[text])]
        change = np.zeros(len(codes) + 1, np.int64)
        change[repeated] += 1
        change[repeated + WINDOW] -= 1
        kept = np.cumsum(change[:-1]) == 0

        count = np.diff(words.first)
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array(count.astype(np.int64)),
             pa.array(np.diff(np.append(0, np.cumsum(~kept))[words.first])),
             joined_words(words, kept)],
            ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Drop from every text the words of passages that a smaller doc_id has.

    A word goes if it lies in 13 words in a row that also stand, exactly alike,
    in a document with a smaller doc_id.  Words are what blanks separate.  All
    texts are judged as given, not by what is left of them.

    ``docs`` has doc_id and text; other columns are ignored.  Null texts have no
    words.  A null doc_id counts as the smallest, and rows with the same doc_id
    as one document, which doesn't repeat itself.  Returns, for each row,
    ``doc_id``, ``n_words``, ``n_removed`` and the remaining words as ``text``.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"),
        F.xxhash64("text").alias("text_hash"))
    seen = (texts.mapInArrow(_count_anchors, "anchor long, doc long")
            .groupBy("anchor").agg(F.min("doc").alias("doc"), F.max("doc").alias("last")))
    first = seen.groupBy("doc").agg(F.collect_list(
        F.col("anchor").bitwiseOR((F.col("doc") != F.col("last")).cast("long"))).alias("first"))
    known = texts.join(first, "doc", "left")

    stretches = known.mapInArrow(
        _repeatable_stretches, "anchor long, doc long, lead boolean, words binary")
    found = (stretches.hint("rebalance", "anchor").sortWithinPartitions("anchor")
             .mapInArrow(_first_windows, "window long, doc long, lead long"))
    new = (found.groupBy("window").agg(F.min("doc").alias("doc"), F.min("lead").alias("lead"))
           .where("lead is null or lead != doc")
           .groupBy("doc").agg(F.collect_list("window").alias("windows")))
    return known.join(new, "doc", "left").mapInArrow(
        _without_repeats, "doc_id long, n_words long, n_removed long, text string")
