"""Words and word shingles of whole Arrow batches of text, as numpy arrays.

A word is a run of bytes other than space and the controls 9 to 13; in UTF-8
these bytes never occur inside another character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACES = [np.uint64(pow(_BASE, 1000 + 77 * k, 1 << 64)) for k in range(64)]
_powers = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, at least ``length`` of them."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        steps = np.full(1 << max(length, 1 << 16).bit_length(), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def portions(batches: Iterator[pa.RecordBatch], column: str,
             limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes of text in each.

    A single longer text stays whole.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        groups = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


@dataclass
class Words:
    """Word i of the portion is ``data[starts[i]:ends[i]]``; text d holds the
    words ``first[d]`` to ``first[d + 1]`` and the bytes from ``offsets[d]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def words_of(texts: pa.Array) -> Words:
    data, offsets = bytes_of(texts)
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(SPACES[data], out=inside[:-1])
    edge = np.zeros(len(data) + 1, bool)  # a text begins here
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:]
    ends = inside[:-1] & (~inside[1:] | edge[1:])
    starts = np.flatnonzero(starts)
    return Words(data, offsets, starts, np.flatnonzero(ends) + 1,
                 np.searchsorted(starts, offsets))


def hashes_between(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of bytes, the same wherever it stands."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data))[:len(data)],
              out=sums[1:], dtype=np.uint64)
    return mixed((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data) + 1)[starts])


def word_hashes(words: Words, lower: bool = True) -> np.ndarray:
    return hashes_between(LOWER[words.data] if lower else words.data, words.starts, words.ends)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of ``size`` words in a row, for every start (also across texts)."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total += hashes[k:k + count] * _PLACES[k]
    return mixed(total)


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has its whole sequence as the one shingle; a text
    without words has none.  A-Z count as lower case.
    """
    words = words_of(texts)
    hashes = word_hashes(words)
    shingles = windows(hashes, size)
    for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - start >= size:
            found = np.sort(shingles[start:end - size + 1])
            new = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=new[1:])
            yield found[new]
        else:
            yield windows(hashes[start:end], end - start) if end > start else hashes[:0]


def stretches_joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """The stretches of bytes in a row, each followed by a space."""
    size = ends - starts + 1
    end = np.cumsum(size)
    joined = np.append(data, np.uint8(32))[np.arange(size.sum()) + np.repeat(starts - end + size, size)]
    joined[end - 1] = 32
    return joined.tobytes()


def joined_words(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's ``kept`` words (one flag per word), joined by one space."""
    starts, ends = words.starts[kept], words.ends[kept]
    end = np.cumsum(ends - starts + 1)
    before = np.append(0, np.cumsum(kept))[words.first]
    cuts, data = np.append(0, end)[before].tolist(), stretches_joined(words.data, starts, ends)
    return pa.array([data[a:max(a, b - 1)].decode() for a, b in zip(cuts, cuts[1:])], pa.string())
