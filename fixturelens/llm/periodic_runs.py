"""Find stretches of text that repeat themselves with a fixed period.

A run of period q is at least three periods long, so for the largest power of
two B up to q it holds a whole aligned block of B words and, q words further
on, the block's next copy.  At each scale B = 1, 2, 4, ... every block is compared
with the windows that begin B to 2B - 1 words after it: a convolution gives
their sums of squared differences.  It is computed by number-theoretic
transforms, exact integers modulo a prime.  Where a sum is zero, the distance
is the seed of a run, which is then followed to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturelens.llm.text import joined_words, portions, word_hashes, words_of

MIN_WORDS = 24
MIN_PERIODS = 3
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"

#: Elements that a transform handles at a time.
_PORTION = 1 << 15
_HASH_PRIMES = (2147483647, 2147483629)


class Transform:
    """Number-theoretic transforms of ``size`` rows, a power of two, column by column.

    Up to 65,536 rows they work modulo 2^16 + 1, where remainders take only
    shifts; beyond, modulo 7 * 2^26 + 1.  3 generates both multiplicative groups.
    """

    def __init__(self, size: int):
        self.size = size
        self.short = size <= 1 << 16
        self.prime = (1 << 16) + 1 if self.short else (7 << 26) + 1
        self.kind = np.uint32 if self.short else np.uint64
        self.ahead = {n: self._powers(n, 1) for n in self._sizes()}
        self.back = {n: self._powers(n, -1) for n in self._sizes()}
        order = np.zeros(1, np.int64)  # row -> frequency
        while len(order) < size:
            order = np.concatenate([2 * order, 2 * order + 1])
        place = np.argsort(order)
        self.mirror = place[-order % size]

    def _sizes(self) -> list[int]:
        return [1 << k for k in range(1, self.size.bit_length())]

    def _powers(self, order: int, sign: int) -> np.ndarray:
        root = pow(3, sign * (self.prime - 1) // order, self.prime)
        powers = np.ones(1, np.uint64)
        while len(powers) < order // 2:
            step = np.uint64(pow(root, len(powers), self.prime))
            powers = np.concatenate([powers, powers * step % np.uint64(self.prime)])
        return powers.astype(self.kind)[:, None]

    def once(self, x: np.ndarray) -> np.ndarray:
        """``x`` below twice the prime, reduced (the difference wraps around if negative)."""
        return np.minimum(x, x - x.dtype.type(self.prime))

    def fold(self, x: np.ndarray) -> np.ndarray:
        """The remainder of a product."""
        if not self.short:
            return x % np.uint64(self.prime)
        kind = x.dtype.type
        return self.once((x & kind(0xFFFF)) + kind(self.prime) - (x >> kind(16)))

    def multiply(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self.fold(a.astype(np.uint64) * b).astype(self.kind)

    def minus(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self.once(a + self.kind(self.prime) - b)

    def forward(self, x: np.ndarray) -> np.ndarray:
        """Frequencies of every column, in bit-reversed order."""
        shape = x.shape
        for size in reversed(self._sizes()):
            x = x.reshape(-1, 2, size // 2, shape[1])
            low, high = x[:, 0], x[:, 1]
            x = np.stack([self.once(low + high),
                          self.fold(self.minus(low, high) * self.ahead[size])], axis=1)
        return x.reshape(shape)

    def backward(self, x: np.ndarray) -> np.ndarray:
        """Inverse of ``forward``, times the size."""
        shape = x.shape
        for size in self._sizes():
            x = x.reshape(-1, 2, size // 2, shape[1])
            low, high = x[:, 0], self.fold(x[:, 1] * self.back[size])
            x = np.stack([self.once(low + high), self.minus(low, high)], axis=1)
        return x.reshape(shape)


transform_of = cache(Transform)


def _copies(values: np.ndarray, at: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks (index into ``at``) and distances of ``block`` to 2 * ``block`` - 1
    words at which the sum of squared differences is zero.

    ``at`` are neighbouring blocks, two more than are asked about where a text ends.
    """
    transform = transform_of(2 * block)
    prime = np.uint64(transform.prime)
    padded = np.append(values, np.zeros(4 * block, values.dtype)) % prime
    squares = np.append(np.uint64(0), np.cumsum(padded * padded % prime))
    rows = np.arange(block)[:, None]
    found, width = [], max(4, _PORTION // (2 * block))
    for k in range(0, max(0, len(at) - 2), width):
        part = at[k:k + width + 2]
        text = np.zeros((2 * block, len(part)), transform.kind)
        text[:block] = padded[part + rows]
        freq = transform.forward(text)
        block_of, after, last = freq[:, :-2], freq[:, 1:-1], freq[:, 2:]
        # The window is the next two blocks; odd frequencies are in the lower half.
        window = np.concatenate([transform.once(after[:block] + last[:block]),
                                 transform.minus(after[block:], last[block:])])
        cross = transform.backward(transform.multiply(block_of[transform.mirror], window))[:block]
        part = part[:-2]
        there = squares[part + rows + 2 * block] - squares[part + rows + block]
        own = squares[part + block] - squares[part]
        # ``cross`` is the product times 2 * block.
        total = (own + there) % prime * np.uint64(block) % prime
        away, which = np.nonzero(total == cross)
        found.append(np.stack([which + k, away + block]))
    return tuple(np.concatenate(found, axis=1)) if found else (at[:0], at[:0])


class Matches:
    """How far the words at two places agree, by 62-bit hashes of stretches."""

    def __init__(self, values: np.ndarray):
        self.tables = []
        for prime in _HASH_PRIMES:
            powers = np.ones(1, np.int64)
            while len(powers) <= len(values):
                step = pow(1_000_003, len(powers), prime)
                powers = np.concatenate([powers, powers * step % prime])
            terms = values.astype(np.int64) % prime * powers[:len(values)] % prime
            self.tables.append((prime, powers, np.append(0, np.cumsum(terms)) % prime))

    def _equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        same = np.ones(len(a), bool)
        for prime, powers, sums in self.tables:
            first = (sums[a + length] - sums[a]) % prime * powers[b - a]
            same &= (first - sums[b + length] + sums[b]) % prime == 0
        return same

    def reach(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, sign: int) -> np.ndarray:
        """Number of words, up to ``most``, that agree from a and b on (1) or before them (-1)."""
        low, high = np.zeros(len(a), np.int64), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            back = middle if sign < 0 else 0
            same = self._equal(a - back, b - back, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def find_runs(values: np.ndarray, first: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs, as rows (start, end, period), in order of start and period.

    ``values`` are numbers below 2^31, one for each word; text t has those from
    ``first[t]`` to ``first[t + 1]``.  A run can't be extended, has no smaller
    period, and is at least ``min_words`` words and three periods long.
    """
    runs = np.zeros((0, 3), np.int64)
    lengths, matches, block = np.diff(first), None, 1
    while MIN_PERIODS * block <= lengths.max(initial=0):
        texts = np.flatnonzero(lengths >= max(min_words, MIN_PERIODS * block))
        count = lengths[texts] // block + 1  # one or two beyond those that have a window
        text = np.repeat(texts, count)
        place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        at = first[text] + place * block
        seed, period = _copies(values, at, block)
        a, low, high = at[seed], first[text[seed]], first[text[seed] + 1]
        sound = a + period + block <= high
        if len(runs):
            # Inside a run with a smaller period, a seed would only find that run again.
            furthest = np.maximum.accumulate(runs[:, 1])
            before = np.searchsorted(runs[:, 0], a, side="right") - 1
            sound &= (before < 0) | (furthest[before] < a + period + block)
        a, period, low, high = a[sound], period[sound], low[sound], high[sound]
        if len(a):
            matches = matches or Matches(values)
            end = a + period + matches.reach(a, a + period, high - a - period, 1)
            start = a - matches.reach(a, a + period, a - low, -1)
            long = end - start >= np.maximum(min_words, MIN_PERIODS * period)
            runs = np.concatenate([runs, np.stack([start, end, period], axis=1)[long]])
            runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
            other = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
            runs = runs[np.append(True, other)[:len(runs)]]
        block *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _with_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for batch in batches for p in portions([batch], "text")):
        words = words_of(part["text"])
        runs = find_runs(word_hashes(words, lower=False) >> np.uint64(33), words.first)
        change = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 1], -1)
        text = np.searchsorted(words.first, runs[:, 0], side="right") - 1
        found = pa.StructArray.from_arrays(
            [pa.array(x) for x in (runs[:, 0] - words.first[text], runs[:, 1] - runs[:, 0],
                                   runs[:, 2])], ["start", "length", "period"])
        edges = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.ListArray.from_arrays(pa.array(edges), found),
             joined_words(words, np.cumsum(change[:-1]) == 0)], ["doc_id", "runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find every run in the texts and keep only its first period.

    A run is a stretch of at least 24 words and three periods in which words one
    period apart are the same, as long as it can be and with no smaller period.
    Words are what blanks separate; they are compared by 31 bits of their hash
    at first and whole stretches of them by 62.

    ``docs`` has doc_id and text; other columns are ignored.  Each row is judged
    by itself, so repeated rows and null or repeated ids change nothing.  Null
    and empty texts have no runs and stay empty.  Returns, for each row,
    ``doc_id``, ``runs`` (start, counted from word 0, length and period, by start
    and period) and the words that stay, joined by one space, as ``text``.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _with_runs, f"doc_id long, runs {RUNS}, text string")


def run_digests(found: DataFrame) -> DataFrame:
    """Per row of ``collapse_runs``: its run with the most periods, and digests of the rest.

    Of runs with equally many periods the first counts, then the one with the
    smaller period.  Without runs ``start``, ``length``, ``period`` and
    ``exponent_milli`` (thousandths of a period) are null.
    """
    most = F.expr("array_max(transform(runs, r -> struct("
                  "r.length / r.period as periods, -r.start as start, -r.period as period, r as run)))")
    listed = F.expr("array_join(transform(runs, r -> "
                    "concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    run = F.col("most.run")
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        run.start.alias("start"), run.length.alias("length"), run.period.alias("period"),
        F.expr("1000 * most.run.length div most.run.period").alias("exponent_milli"),
        F.sha2(F.encode(listed, "UTF-8"), 256).alias("runs_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("collapsed_sha256"))
