"""Keep documents that read like trusted text, by an n-gram language model.

The model is an interpolated modified Kneser-Ney model of word pieces, given
the pieces before them in the document, across word borders.  Its counts come
from trusted documents.  N-grams are whole numbers of 16 bits a piece.

The count table is cut into shards by the last piece but one of an n-gram.  A
shard holds all that the probability of such an n-gram takes, besides the counts
of single pieces, and has a largest size.  Each shard in turn is sent to the
tasks that read the documents and joined there with their n-grams, so the
documents' n-grams, many times the corpus in volume, are never shuffled: only
one partial sum for each document and shard is.

A document's perplexity (per piece) is compared with the spread of trusted
documents in its language.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturelens.llm.tables import stored
from fixturelens.llm.text import portions, word_hashes, words_of

ORDER = 3
# Bits of a piece in an n-gram.
BITS = 16
# Pieces that stand before a document, ORDER - 1 times, and after it.
START, END = 1, 2
# Up to so many ids of trusted documents, about 40 MB in memory, are sent to every task.
BROADCAST_IDS = 1_000_000
# A shard takes further pieces up to so many n-grams: 12 bytes each to send,
# about 30 in a worker.
SHARD_GRAMS = 6_000_000

_processors = {}
_shards = {}


def _processor(tokenizer: str):
    if tokenizer not in _processors:
        from sentencepiece import SentencePieceProcessor
        _processors[tokenizer] = SentencePieceProcessor(model_file=tokenizer)
        if _processors[tokenizer].get_piece_size() > 1 << BITS:
            raise ValueError(f"{tokenizer} has more than {1 << BITS} pieces")
    return _processors[tokenizer]


def _text_grams(texts: pa.Array, tokenizer: str, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each piece, and the text it is in; none for texts without words."""
    words = words_of(texts)
    _, first, which = np.unique(word_hashes(words, lower=False), return_index=True, return_inverse=True)
    raw = words.data.tobytes()
    units = _processor(tokenizer).encode(
        [raw[words.starts[i]:words.ends[i]].decode() for i in first], num_threads=1)
    units += [[START] * (order - 1), [END]]
    sizes = np.fromiter(map(len, units), np.int64, len(units))
    pieces = np.fromiter((p for unit in units for p in unit), np.int64, sizes.sum())

    some = np.flatnonzero(np.diff(words.first))
    borders = np.stack([words.first[some], words.first[some + 1]], axis=1).ravel()
    which = np.insert(which, borders, np.tile([len(units) - 2, len(units) - 1], len(some)))
    text = np.repeat(some, np.diff(words.first)[some] + 2)
    lengths = sizes[which]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    row = pieces[np.repeat((np.cumsum(sizes) - sizes)[which] - ends + lengths, lengths) + np.arange(total)]
    grams = row.copy()
    for k in range(1, order):
        grams[k:] |= row[:-k] << (BITS * k)
    real = row != START
    return grams[real], np.repeat(text, lengths)[real]


def _counted(texts: DataFrame, tokenizer: str, order: int) -> DataFrame:
    """gram and n over all of the column text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "text", 1 << 23):
            grams, n = np.unique(_text_grams(part.column("text"), tokenizer, order)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams, pa.int64()), pa.array(n, pa.int64())],
                                             ["gram", "n"])
    return texts.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(
        F.sum("n").alias("n"))


@dataclass
class Model:
    """Counts of trusted text.

    ``grams`` (gram, n) has the n-grams of ``order`` pieces.  ``cuts`` are, for
    each shorter size too, what is taken off a count of 0, 1, 2 and 3 or more.
    ``singles`` tells after how many different pieces each piece was seen.
    """

    order: int
    grams: DataFrame
    cuts: dict[int, np.ndarray]
    singles: np.ndarray


def _cuts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Discounts, from how many n-grams have the counts 1 to 4."""
    share = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    return np.array([0.0] + [
        min(max(k - (k + 1) * share * b / a, 0.1), k - 0.1) if a and b else k * 0.5
        for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))])


def train(spark: SparkSession, trusted: DataFrame, tokenizer: str, order: int = ORDER) -> Model:
    """Train on the column text of ``trusted``; ``order`` is 2 or 3."""
    grams = stored(spark, _counted(trusted, tokenizer, order), "gram-counts")
    cuts, counts = {}, grams
    for size in range(order, 1, -1):
        if size < order:  # in how many different places a shorter gram continues
            counts = counts.groupBy(F.col("gram").bitwiseAND(F.lit((1 << BITS * size) - 1)).alias("gram")
                                    ).agg(F.count("*").alias("n"))
        tally = np.array(counts.groupBy(F.col("gram").bitwiseAND(F.lit((1 << BITS) - 1))).agg(
            F.count("*"), *[F.count_if(F.col("n") == k) for k in range(1, 5)]
        ).collect(), np.int64).reshape(-1, 6)  # one row for each piece of the vocabulary at most
        cuts[size] = _cuts(*tally[:, 2:].sum(axis=0).tolist())
    singles = np.zeros(_processor(tokenizer).get_piece_size(), np.int64)
    singles[tally[:, 0]] = tally[:, 1]
    cuts[1] = _cuts(*np.bincount(singles, minlength=5)[1:5].tolist())
    return Model(order, grams, cuts, singles)


class Shard:
    """Probabilities of the n-grams whose last piece but one belongs to the shard.

    ``grams`` are in ascending order and ``counts`` are theirs.
    """

    def __init__(self, order: int, cuts: dict[int, np.ndarray], singles: np.ndarray,
                 grams: np.ndarray, counts: np.ndarray):
        total = max(singles.sum(), 1)
        cut = cuts[1][np.minimum(singles, 3)]
        even, left = 1 / len(singles), cut.sum() / total if singles.any() else 1.0
        self.singles = (singles, (singles - cut) / total + left * even,
                        np.where(singles == total, 1.0, left) * even)
        self.levels = []
        for size in range(order, 1, -1):
            cut = cuts[size][np.minimum(counts, 3)]
            contexts, first = np.unique(grams >> BITS, return_index=True)
            totals = np.add.reduceat(counts, first, dtype=np.int64) if len(first) else first
            weights = np.add.reduceat(cut, first) / totals if len(first) else cut
            own = (counts - cut) / np.repeat(totals, np.diff(first, append=len(grams)))
            last = np.iinfo(np.int64).max  # found for what isn't there
            self.levels.append((
                np.append(grams, last), np.append(counts, counts.dtype.type(0)), np.append(own, 0).astype(np.float32),
                np.append(contexts, last), np.append(totals, 0), np.append(weights, 1.0)))
            grams, counts = np.unique(grams & ((1 << BITS * (size - 1)) - 1), return_counts=True)
        self.levels.reverse()

    def probabilities(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the last piece of each gram after the ones before it.

        Also what it would be if training hadn't seen the gram, and how often it did.
        """
        seen, chance, without = (values[grams & ((1 << BITS) - 1)] for values in self.singles)
        for size, (known, counts, own, contexts, totals, weights) in enumerate(self.levels, 2):
            tail = grams & ((1 << BITS * size) - 1)
            # A shorter gram that continued in one place only goes with that place.
            lower = np.where(seen == 1, without, chance)
            at = np.searchsorted(known, tail)
            at[known[at] != tail] = -1
            context = np.searchsorted(contexts, tail >> BITS)
            context[contexts[context] != tail >> BITS] = -1
            seen, weight = counts[at], weights[context]
            chance = own[at] + weight * chance
            without = lower * np.where(seen == totals[context], 1.0, weight)
        return chance, without, seen


def shards(model: Model) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last piece of each shard, its n-grams in order and their counts."""
    piece = F.shiftright("gram", BITS).bitwiseAND(F.lit((1 << BITS) - 1))
    sizes = np.zeros(1 << BITS, np.int64)
    for row in model.grams.groupBy(piece.alias("piece")).count().collect():  # the vocabulary at most
        sizes[row["piece"]] = row["count"]
    first = 0
    while first < len(sizes):
        fits = int(np.searchsorted(np.cumsum(sizes[first:]), SHARD_GRAMS, "right"))
        last = first + max(fits, 1) - 1
        table = model.grams.where(piece.between(first, last)).select("gram", F.col("n").cast("int")).toArrow()
        grams, counts = table["gram"].to_numpy(), table["n"].to_numpy()
        order = np.argsort(grams)
        yield first, last, grams[order], counts[order]
        first = last + 1


def _sums(part: pa.RecordBatch, tokenizer: str, order: int, first: int, last: int,
          shard: Shard) -> list[np.ndarray]:
    """Pieces of each text that the shard answers for, their log-probability, and the same held out."""
    grams, text = _text_grams(part.column("text"), tokenizer, order)
    piece = grams >> BITS & ((1 << BITS) - 1)
    inside = (piece >= first) & (piece <= last)
    grams, text = grams[inside], text[inside]
    found, which, times = np.unique(grams, return_inverse=True, return_counts=True)
    chance, without, seen = shard.probabilities(found)
    score = np.log(chance)
    rows = part.num_rows
    sums = np.bincount(text, score[which], rows)
    # N-grams of a training text that training saw in no other text.
    fitted = part.column("fitted").to_numpy(zero_copy_only=False).astype(bool)
    at = np.flatnonzero((times >= seen)[which] & fitted[text])
    _, pair, n = np.unique(text[at] * len(found) + which[at], return_inverse=True, return_counts=True)
    at = at[n[pair] >= seen[which[at]]]
    change = np.bincount(text[at], (np.log(without) - score)[which[at]], rows)
    return [np.bincount(text, minlength=rows), sums, sums + change]


def perplexities(spark: SparkSession, docs: DataFrame, model: Model, tokenizer: str) -> DataFrame:
    """doc_id, lang, perplexity of every whole text (null: no words), and ``held_out``.

    ``docs`` has doc_id, lang, text and ``fitted``, which marks training
    documents.  For these, ``held_out`` is the perplexity with the n-grams that
    training saw in no other document taken as unseen; for others it is the same
    as ``perplexity``.
    """
    rows = docs.select("doc_id", "lang", F.xxhash64("doc_id", "text").alias("row_key"), "text", "fitted")
    parts = []
    for first, last, grams, counts in shards(model):
        shared = spark.sparkContext.broadcast((model.order, model.cuts, model.singles, grams, counts))
        parts.append(stored(spark, rows.mapInArrow(
            _scorer(shared, tokenizer, first, last),
            "doc_id long, lang string, row_key long, n long, score double, held_out double"), "shard-scores"))
        shared.destroy()
    mean = lambda score: F.exp(-F.sum(score) / F.sum("n"))
    # Equal rows meet here; each comes out again.
    return reduce(DataFrame.unionAll, parts).groupBy("doc_id", "lang", "row_key").agg(
        F.when(F.sum("n") > 0, mean("score")).alias("perplexity"),
        F.when(F.sum("n") > 0, mean("held_out")).alias("held_out"), F.count("*").alias("rows")
    ).select("doc_id", "lang", "perplexity", "held_out",
             F.explode(F.sequence(F.lit(1), F.expr(f"rows div {len(parts)}")))).drop("col")


def _scorer(shared: Broadcast, tokenizer: str, first: int, last: int):
    name = uuid.uuid4().hex  # a worker keeps the shard from task to task

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _shards:
            _shards.clear()
            _shards[name] = Shard(*shared.value)
        order = shared.value[0]
        for part in portions(batches, "text", 1 << 22):
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:3], *map(pa.array, _sums(part, tokenizer, order, first, last, _shards[name]))],
                ["doc_id", "lang", "row_key", "n", "score", "held_out"])
    return run


def classify_documents(spark: SparkSession, docs: DataFrame, trusted_ids: DataFrame, tokenizer: str,
                       order: int = ORDER, spread: float = 3.0) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text, lang) by a model of the trusted ones.

    ``trusted_ids`` has the doc_id of documents known to be good; the model is
    trained on all of them.
    ``tokenizer`` is a SentencePiece model file that every executor can read.  A
    language's limit is the upper quartile of its trusted documents'
    log-perplexity plus ``spread`` times the distance between the quartiles; a
    language without trusted documents has the limit of all.  Texts without
    words have no perplexity and aren't kept.  Returns doc_id, lang, perplexity,
    max_perplexity and kept.
    """
    ids = stored(spark, trusted_ids.select(F.col("doc_id").cast("long")).where(
        "doc_id is not null").distinct(), "trusted-ids")
    few = ids.count() <= BROADCAST_IDS
    fitted = ids.withColumn("fitted", F.lit(True))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"),
                       F.col("text").cast("string")).join(
        F.broadcast(fitted) if few else fitted, "doc_id", "left").select(
        "doc_id", "lang", "text", F.coalesce("fitted", F.lit(False)).alias("fitted"))
    if not few:  # the texts are read again for every shard, but shuffled once
        rows = stored(spark, rows, "marked-documents")
    model = train(spark, rows.where("fitted"), tokenizer, order)
    scores = stored(spark, perplexities(spark, rows, model, tokenizer), "perplexities")
    known = scores.join(ids, "doc_id", "left_semi").where("perplexity is not null").select(
        "lang", F.log("held_out").alias("log"))
    quartiles = F.percentile_approx("log", [0.25, 0.75], 10_000)
    limit = F.exp(F.col("q")[1] + spread * (F.col("q")[1] - F.col("q")[0]))
    by_language = known.groupBy("lang").agg(quartiles.alias("q")).select(
        F.col("lang").alias("of"), limit.alias("own"))
    overall = known.agg(quartiles.alias("q")).select(limit.alias("overall")).first()[0]
    judged = scores.join(by_language, F.col("lang").eqNullSafe(F.col("of")), "left").withColumn(
        "max_perplexity", F.coalesce("own", F.lit(overall).cast("double")))
    return judged.select("doc_id", "lang", "perplexity", "max_perplexity", F.coalesce(
        F.col("perplexity") <= F.col("max_perplexity"), F.lit(False)).alias("kept"))
