"""Token ids of documents as length-delimited binary records.

A folder of ``part-<n>.records`` files holds the documents in ascending doc_id
order, across and within files.  All numbers are little-endian.  A record is

    uint64  length of the payload
    uint32  masked checksum of those 8 bytes
    bytes   payload: int64 doc_id (the smallest int64 for null), uint16 bytes
            per id (2 if all ids of the record fit, else 4), then the ids
    uint32  masked checksum of the payload

A checksum is a CRC-32, rotated right by 15 bits plus ``MASK``, so that data
which holds checksums itself is still well protected.  ``part-<n>.index`` has
the uint64 offset of every record, for reading records in any order.
"""

from __future__ import annotations

import posixpath
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturelens.llm.text import SPACES, bytes_of, hashes_between, portions, stretches_joined

MASK = 0xA282EAD8
NO_ID = -(1 << 63)
# Distinct words whose ids a worker keeps at a time.
KEPT_WORDS = 400_000
# Words of letters alone that are encoded in one go.
WORDS_AT_ONCE = 500

# ASCII marks at which a word is cut; not the apostrophe, nor < | > of special tokens.
_MARK = np.zeros(256, bool)
_MARK[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in "'<|>"]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[b for b in range(128) if chr(b).isalpha()]] = True


@dataclass
class KnownWords:
    """Ids of words by hash: those of ``keys[k]`` are ``ids[at[k]:at[k] + sizes[k]]``."""

    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))  # ascending
    at: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    sizes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """Which of the ascending ``keys`` are not known."""
        return np.flatnonzero(np.searchsorted(self.keys, keys) == np.searchsorted(self.keys, keys, "right"))

    def add(self, keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray, at: np.ndarray) -> None:
        place = np.searchsorted(self.keys, keys)
        self.at = np.insert(self.at, place, at + len(self.ids))
        self.sizes = np.insert(self.sizes, place, sizes)
        self.keys = np.insert(self.keys, place, keys)
        self.ids = np.concatenate([self.ids, ids])


_encoders: dict[str, tuple[object, np.ndarray, KnownWords]] = {}


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK) & 0xFFFFFFFF


def _load(tokenizer_file: str) -> tuple[object, np.ndarray, KnownWords]:
    """The tokenizer, which of its ids end a word, and the words known so far."""
    if tokenizer_file not in _encoders:
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = tokenizer.get_vocab()
        ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        _encoders[tokenizer_file] = (tokenizer, ends_word, KnownWords())
    return _encoders[tokenizer_file]


def _word_ids(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, tokenizer,
              ends_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of the words ``data[starts[k]:ends[k]]``, how many each has, and where they begin.

    Every word has at least one id that ends a word.  So if words of letters
    encoded together have no more such ids than words, these tell them apart.
    """
    raw = data.tobytes()
    word = lambda k: raw[starts[k]:ends[k]].decode()
    other = np.append(0, np.cumsum(~_LETTER[data], dtype=np.int64))
    plain = other[ends] == other[starts]
    wide = np.append(0, np.cumsum(data > 127, dtype=np.int64))
    for k in np.flatnonzero(wide[ends] > wide[starts]).tolist():
        plain[k] = word(k).isalpha()
    plain &= ends_word.any()
    letters = np.flatnonzero(plain)
    groups = [letters[i:i + WORDS_AT_ONCE] for i in range(0, len(letters), WORDS_AT_ONCE)]
    spaced = stretches_joined(data, starts[letters], ends[letters])
    cuts = np.append(0, np.cumsum(ends[letters] - starts[letters] + 1))
    cuts = np.append(cuts[:-1:WORDS_AT_ONCE], cuts[-1]).tolist()
    joined = [spaced[a:b].decode() for a, b in zip(cuts, cuts[1:])]
    sizes, at = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    parts, held = [], 0
    for group, found in zip(groups, tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
        together = np.array(found.ids, np.uint32)
        last = np.flatnonzero(ends_word[together]) + 1
        if len(last) == len(group):
            sizes[group] = np.diff(last, prepend=0)
            at[group] = held + last - sizes[group]
            parts.append(together)
            held += len(together)
        else:
            plain[group] = False
    rest = np.flatnonzero(~plain).tolist()
    alone = tokenizer.encode_batch_fast([word(k) for k in rest], add_special_tokens=False)
    for k, found in zip(rest, alone):
        sizes[k], at[k] = len(found.ids), held
        parts.append(np.array(found.ids, np.uint32))
        held += sizes[k]
    return np.concatenate([np.zeros(0, np.uint32), *parts]), sizes, at


def encode_texts(texts: pa.Array, tokenizer_file: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and where each text's ids begin.

    For tokenizers that drop white space and never join an ASCII letter with
    the mark beside it: such pieces are encoded once each and looked up after.
    """
    tokenizer, ends_word, known = _load(tokenizer_file)
    data, offsets = bytes_of(texts)
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    space, mark, letter = SPACES[data], _MARK[data], _LETTER[data]
    begins[1:-1] |= space[:-1] | (letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])
    ends = np.flatnonzero(~space & (begins[1:] | np.append(space[1:], True))) + 1
    starts = np.flatnonzero(~space & begins[:-1])
    if not len(starts):
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    keys, first, which = np.unique(hashes_between(data, starts, ends),
                                return_index=True, return_inverse=True)
    if len(known.keys) > KEPT_WORDS:
        known = KnownWords()
        _encoders[tokenizer_file] = tokenizer, ends_word, known
    new = known.missing(keys)
    known.add(keys[new], *_word_ids(data, starts[first[new]], ends[first[new]], tokenizer, ends_word))
    place = np.searchsorted(known.keys, keys)[which]
    count = known.sizes[place]
    before = np.append(0, np.cumsum(count))
    out = known.ids[np.repeat(known.at[place] - before[:-1], count) + np.arange(before[-1])]
    return out, before[np.searchsorted(starts, offsets)]


def _written(folder: str, tokenizer_file: str, end_id: int) -> Callable:
    """Write one partition's records and index; return a row about the file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name = posixpath.join(path, f"part-{TaskContext.get().partitionId():06d}")
        own = f"{name}-{uuid.uuid4().hex}"  # a repeated task doesn't touch another's files
        offset, offsets, tokens = 0, [], 0
        with store.open_output_stream(f"{own}.tmp") as out:
            for part in portions(batches, "text"):
                ids, at = encode_texts(part.column("text"), tokenizer_file)
                for k, doc_id in enumerate(part.column("doc_id").to_pylist()):
                    own_ids = np.append(ids[at[k]:at[k + 1]], np.uint32(end_id))
                    width = 2 if own_ids.max() < 1 << 16 else 4
                    payload = (struct.pack("<qH", NO_ID if doc_id is None else doc_id, width)
                               + own_ids.astype(f"<u{width}").tobytes())
                    length = struct.pack("<Q", len(payload))
                    out.write(length + struct.pack("<I", masked_checksum(length)) + payload
                              + struct.pack("<I", masked_checksum(payload)))
                    offsets.append(offset)
                    offset += len(payload) + 16
                    tokens += len(own_ids)
        with store.open_output_stream(f"{own}-index.tmp") as out:
            out.write(np.array(offsets, "<u8").tobytes())
        store.move(f"{own}.tmp", f"{name}.records")
        store.move(f"{own}-index.tmp", f"{name}.index")
        yield pa.RecordBatch.from_pydict({"file": [posixpath.basename(name)],
                                          "records": [len(offsets)], "tokens": [tokens]})
    return run


def write_token_records(spark: SparkSession, docs: DataFrame, folder: str, tokenizer_file: str,
                        end_id: int) -> list[tuple[str, int, int]]:
    """Encode every whole text of ``docs`` (doc_id, text) and write its records.

    ``end_id`` follows each document's ids; a null text has only that.
    ``folder`` is a new folder on storage that all executors share.  Returns
    (file, records, tokens) for each file, in order.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    order = [F.col("doc_id").asc_nulls_first(), F.length("text")]
    written = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
               .mapInArrow(_written(folder, tokenizer_file, end_id),
                           "file string, records long, tokens long"))
    return sorted(map(tuple, written.collect()))  # a row per file


def _read(folder: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_stream(posixpath.join(path, f"{name}.records")) as source:
                    rows, held = [], 0
                    while head := source.read(12):
                        if masked_checksum(head[:8]) != struct.unpack("<I", head[8:])[0]:
                            raise ValueError(f"{name}: damaged record length")
                        payload = source.read(struct.unpack("<Q", head[:8])[0])
                        if masked_checksum(payload) != struct.unpack("<I", source.read(4))[0]:
                            raise ValueError(f"{name}: damaged record")
                        doc_id, width = struct.unpack_from("<qH", payload)
                        ids = np.frombuffer(payload, f"<u{width}", offset=10).astype("<u4")
                        rows.append((None if doc_id == NO_ID else doc_id, start, ids.tobytes()))
                        start += len(ids)
                        held += ids.nbytes
                        if held > 4 << 20:
                            yield _batch(rows)
                            rows, held = [], 0
                    yield _batch(rows)
    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    ids, starts, data = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(data, pa.binary())],
        ["doc_id", "start", "ids"])


def read_token_records(spark: SparkSession, folder: str,
                       files: list[tuple[str, int, int]]) -> DataFrame:
    """Read records back, checking every checksum.

    Returns doc_id, ``start`` (the ids of all documents before) and ``ids``,
    the document's ids as little-endian unsigned 32-bit integers.
    """
    starts, before = [], 0
    for name, _, tokens in files:
        starts.append((name, before))
        before += tokens
    listed = spark.createDataFrame(starts, "file string, start long")
    return listed.repartition(max(1, len(starts)), "file").mapInArrow(
        _read(folder), "doc_id long, start long, ids binary")
