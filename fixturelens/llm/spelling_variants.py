"""Group words with their spelling variants: words one edit apart.

A word's letter counts are a point.  Inserting or deleting a letter moves it by
one, replacing a letter by two: one count up, one down.  K-d trees over these
points, one for each word length, find the near words: a search for a word goes
only into boxes that one such edit can reach.

The upper part of the trees is fitted on a sample and deals the words to tasks;
every word goes to the one box that it lies in, where it can be found, and as a
question to the boxes in reach.  Each task continues the tree below its box and
compares the letters of what is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturelens.llm.tables import stored

MIN_LETTERS = 7
MIN_COUNT = 2
#: A form is so many times as frequent as its variant.
MUCH_MORE_OFTEN = 10
#: Words, about, on which the upper trees are fitted, and words for each of their boxes.
SAMPLE = 50_000
BOX_WORDS = 20_000

_DIMS = 32
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Letters are below U+0100.  Rare ones share a dimension, which only widens the search.
_DIM = np.arange(256) % 6 + 26
_DIM[97:123] = np.arange(26)


def _letters(words: list[str], length: int) -> np.ndarray:
    """One row of code points for each word; all have the same length."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(-1, length)


def _counts(letters: np.ndarray) -> np.ndarray:
    cells = np.arange(len(letters))[:, None] * _DIMS + _DIM[letters]
    return np.bincount(cells.ravel(), minlength=len(letters) * _DIMS).reshape(-1, _DIMS)


class KdTree:
    """Boxes of at most ``size`` points; equal points can't be parted."""

    def __init__(self, points: np.ndarray, size: int):
        self.dim, self.most, self.below, self.boxes = [], [], [], []
        waiting = [(np.arange(len(points)), None)]
        while waiting:
            held, parent = waiting.pop()
            if parent is not None:
                self.below[parent[0]][parent[1]] = len(self.dim)
            node = len(self.dim)
            split = self._split(points[held], size)
            self.dim.append(-1 if split is None else split[0])
            self.most.append(len(self.boxes) if split is None else split[1])
            self.below.append([-1, -1])
            if split is None:
                self.boxes.append(held)
            else:
                left = points[held, split[0]] <= split[1]
                waiting += [(held[left], (node, 0)), (held[~left], (node, 1))]
        self.dim, self.most, self.below = map(np.array, (self.dim, self.most, self.below))

    @staticmethod
    def _split(points: np.ndarray, size: int) -> tuple[int, int] | None:
        """Dimension and highest value of the lower half, where the points differ most."""
        if len(points) <= size:
            return None
        dim = int(points.var(axis=0).argmax())
        values = np.sort(points[:, dim])
        most = int(values[(len(values) - 1) // 2])
        if most == values[-1]:
            most = int(values[np.searchsorted(values, most) - 1]) if values[0] < most else None
        return None if most is None else (dim, most)

    def reach(self, points: np.ndarray, up: bool, down: bool) -> tuple[np.ndarray, np.ndarray]:
        """Points and the boxes that they lie in after at most one count went up
        by one, if ``up``, and at most one other down, if ``down``."""
        point = np.arange(len(points))
        node = np.zeros(len(points), np.int64)
        raised = np.full(len(points), -1 if up else -2)  # dimension; -1: still free, -2: ruled out
        lowered = np.full(len(points), -1 if down else -2)
        ended = []
        while len(point):
            dim = self.dim[node]
            box = dim < 0
            ended.append(np.stack([point[box], self.most[node[box]]]))
            point, node, dim, raised, lowered = (
                x[~box] for x in (point, node, dim, raised, lowered))
            value = points[point, dim] + (raised == dim) - (lowered == dim)
            over = value - self.most[node]
            left = over <= 0
            other_up = left & (over == 0) & (raised == -1) & (lowered != dim)
            other_down = ~left & (over == 1) & (lowered == -1) & (raised != dim)
            crossing = np.flatnonzero(other_up | other_down)
            went_up = other_up[crossing]
            near, far = self.below[node, (~left).astype(int)], self.below[node, left.astype(int)]
            new_raised = np.where(went_up, dim[crossing], raised[crossing])
            new_lowered = np.where(went_up, lowered[crossing], dim[crossing])
            node = np.concatenate([near, far[crossing]])
            point = np.concatenate([point, point[crossing]])
            raised = np.concatenate([raised, new_raised])
            lowered = np.concatenate([lowered, new_lowered])
        return tuple(np.concatenate(ended, axis=1)) if ended else (point, node)


def _by_length(words: list[str]) -> dict[int, np.ndarray]:
    lengths = np.array([len(w) for w in words], np.int64)
    return {int(n): np.flatnonzero(lengths == n) for n in np.unique(lengths)}


def _dealt(trees: dict[int, KdTree]):
    """Function that sends each word to its box (home) and to those in its reach."""
    def run(batches):
        for batch in batches:
            words = batch["word"].to_pylist()
            for length, rows in _by_length(words).items():
                points = _counts(_letters([words[k] for k in rows], length))
                for other in (length - 1, length, length + 1):
                    tree = trees.get(other) or KdTree(points[:0], 1)
                    point, box = tree.reach(points, other >= length, other <= length)
                    home = np.zeros(len(point), bool)
                    if other == length:
                        own, lies = tree.reach(points, False, False)
                        at = np.empty(len(points), np.int64)
                        at[own] = lies
                        home = at[point] == box
                    sent = batch.take(pa.array(rows[point]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(point), other)), pa.array(box), sent["word"],
                         sent["n"], pa.array(home)], ["length", "box", "word", "n", "home"])
    return run


def _one_edit(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Whether the words of each row differ by one replaced or one inserted letter."""
    length = shorter.shape[1]
    if longer.shape[1] == length:
        return (longer != shorter).sum(axis=1) == 1
    agree = lambda a, b: np.logical_and.accumulate(a == b, axis=1).sum(axis=1)
    return (agree(longer[:, :length], shorter)
            + agree(longer[:, :0:-1], shorter[:, ::-1])) >= length


def _signature(points: np.ndarray) -> np.ndarray:
    """Two bits for each count, one set for 1 and both from 2 on."""
    bits = ((1 << np.minimum(points, 2)) - 1).astype(np.uint64)
    return (bits << (2 * np.arange(_DIMS, dtype=np.uint64))).sum(axis=1, dtype=np.uint64)


def _near_in_box(rows: pa.Table) -> pa.Table:
    """All (word, near word) of one box: near words are those at home in it."""
    words = np.array(rows["word"].to_pylist(), object)
    home = np.flatnonzero(rows["home"].to_numpy())
    found = [np.zeros((2, 0), np.int64)]
    if len(home):
        length = len(words[home[0]])
        letters = _letters(words[home].tolist(), length)
        points = _counts(letters)
        tree, marks = KdTree(points, 16), _signature(points)
        held = np.concatenate(tree.boxes)
        size = np.array([len(b) for b in tree.boxes])
        start = np.cumsum(size) - size
        for own, asking in _by_length(words.tolist()).items():
            for part in (asking[k:k + 4096] for k in range(0, len(asking), 4096)):
                mine = _letters(words[part].tolist(), own)
                own_points = _counts(mine)
                who, box = tree.reach(own_points, length >= own, length <= own)
                count = size[box]
                who = np.repeat(who, count)
                within = np.arange(len(who)) - np.repeat(np.cumsum(count) - count, count)
                whom = held[np.repeat(start[box], count) + within]
                close = np.bitwise_count(_signature(own_points)[who] ^ marks[whom]) <= 2
                who, whom = who[close], whom[close]
                step = max(1, (1 << 24) // (length + 1))
                for k in range(0, len(who), step):
                    a, b = mine[who[k:k + step]], letters[whom[k:k + step]]
                    near = np.flatnonzero(_one_edit(a, b) if own >= length else _one_edit(b, a)) + k
                    found.append(np.stack([part[who[near]], home[whom[near]]]))
    word, near = np.concatenate(found, axis=1)
    named = rows.take(pa.array(near))
    return pa.table({"word": rows["word"].take(pa.array(word)), "near": named["word"],
                     "near_n": named["n"]})


def letter_runs(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """Every run of at least ``min_letters`` Latin letters (up to U+00FF) in the texts
    of ``docs``, as ``doc_id`` and ``word``, with A-Z in lower case."""
    runs = docs.select(F.col("doc_id").cast("long"), F.explode(F.expr(
        r"regexp_extract_all(cast(text as string), '[A-Za-z\\u00C0-\\u00FF]+', 0)")).alias("word"))
    return runs.where(F.length("word") >= min_letters).select(
        "doc_id", F.translate("word", _UPPER, _UPPER.lower()).alias("word"))


def group_spellings(spark: SparkSession, occurrences: DataFrame,
                    min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Group the words of ``occurrences`` (one row for each time a word stands somewhere).

    Words are near if one inserted, deleted or replaced letter tells them apart.
    A word's form is its most frequent near word (of equally frequent ones, the
    first in code-point order) if that is at least ten times as frequent.

    Only ``word`` is read: letters up to U+00FF.  Null and shorter words and those
    found less than ``min_count`` times are left out.  Returns for each word
    ``word``, ``form`` (null without), ``root`` (the end of its chain of forms, or
    the word itself), ``n``, ``n_near`` and ``form_n``.
    """
    words = stored(spark, occurrences.where(F.length("word") >= min_letters)
                   .groupBy("word").agg(F.count("*").alias("n"))
                   .where(F.col("n") >= min_count), "words")
    total = max(1, words.count())
    drawn = words.where(F.pmod(F.xxhash64("word"), F.lit(total)) < SAMPLE)
    sample = [r[0] for r in drawn.select("word").collect()]
    box = max(8, len(sample) * BOX_WORDS // total)
    trees = {length: KdTree(_counts(_letters([sample[k] for k in rows], length)), box)
             for length, rows in _by_length(sample).items()}
    near = (words.mapInArrow(_dealt(trees), "length long, box long, word string, n long, home boolean")
            .groupBy("length", "box")
            .applyInArrow(_near_in_box, "word string, near string, near_n long"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    near = near.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form = -F.col("best.less") >= MUCH_MORE_OFTEN * F.col("n")
    found = stored(spark, words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(form, F.col("best.word")).alias("form"),
        F.when(form, -F.col("best.less")).alias("form_n")), "near-words")

    # Each step doubles how far a root lies; forms are ten times as frequent each time.
    roots, open_ends = found.where("form is not null").select("word", F.col("form").alias("root")), True
    while open_ends:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        roots = stored(spark, roots.join(further, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"),
            F.col("beyond").isNotNull().alias("moved")), "roots")
        open_ends = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
