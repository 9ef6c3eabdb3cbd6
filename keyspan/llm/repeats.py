"""Remove word sequences that already stand in an earlier document, by sorted hashes of word runs.

The runs of the repeat length of all documents are split by their first
words. A group of runs that is too large for memory is split by a hash of all
their words. Sorting the hashes of a group puts equal runs side by side. Every
run there but those of the least document is a repeat.

A suffix travels as a 64-bit label of its words and not as text. Copies within
a task are settled there, so a passage of very many documents sends one
document's suffixes from each task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from keyspan.llm.columns import add_columns, as_bytes, named, unused
from keyspan.llm.words import spaced_words

#: Words of the short prefix, and the number of groups its hash tells apart.
PREFIX, CODES = 3, 4096
#: Suffixes in a group that one task holds, and in a chunk that is compared before anything is sent.
GROUP, CHUNK = 3_000_000, 1_000_000
#: The part number of repeats found within a chunk, and the number of groups that these rows spread over.
WITHIN, SPREAD = -1, 1024
NO_KEY = np.iinfo(np.int64).max

_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def _joined(labels: np.ndarray, step: int) -> np.ndarray:
    """Labels of the runs that begin with one labelled run and end with that ``step`` words later."""
    return _mixed(labels[:len(labels) - step] * _MIX + labels[step:])


def run_labels(numbers: np.ndarray, width: int) -> np.ndarray:
    """The label of each run of ``width`` words, from labels of runs of 1, 2, 4 and more words."""
    labels, size = numbers, 1
    while size < width:
        step = min(size, width - size)
        labels, size = _joined(labels, step), size + step
    return labels


def word_numbers(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def prefix_codes(numbers: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` words the code of its first ones."""
    labels = _mixed(run_labels(numbers, min(PREFIX, width))[:max(0, len(numbers) - width + 1)])
    return (labels >> np.uint64(64 - CODES.bit_length() + 1)).astype(np.int64)


def suffix_labels(words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of ``width`` words its 64-bit label and the code of its first words."""
    if len(words) < width:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    numbers = word_numbers(words)
    return run_labels(numbers, width), prefix_codes(numbers, width)


class Parts:
    """Which part each suffix belongs to: light prefix codes share parts, heavy ones are split by all their words."""

    def __init__(self, counts: np.ndarray, group: int = GROUP):
        self.first = np.zeros(len(counts), np.int64)
        self.split = np.ones(len(counts), np.uint64)
        part, filled = 0, 0
        for code, count in enumerate(counts.tolist()):
            if count > group:
                part += filled > 0
                self.first[code], self.split[code] = part, -(-count // group)
                part, filled = part + int(self.split[code]), 0
            else:
                if filled + count > group:
                    part, filled = part + 1, 0
                self.first[code], filled = part, filled + count
        self.count = part + 1
        self.alone = bool((self.split == 1).all())

    def of(self, labels: np.ndarray, codes: np.ndarray) -> np.ndarray:
        if self.alone:
            return self.first[codes]
        return self.first[codes] + ((labels >> np.uint64(8)) % self.split[codes]).astype(np.int64)


def _in_earlier(labels: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each suffix whether an equal one belongs to a lesser key."""
    if not len(labels):
        return np.zeros(0, bool)
    order = np.argsort(labels)
    ordered = labels[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    least = np.minimum.reduceat(keys[order], np.flatnonzero(new))
    repeated = np.empty(len(labels), bool)
    repeated[order] = keys[order] > least[np.cumsum(new) - 1]
    return repeated


def _prefix_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many suffixes have each prefix code."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CODES, np.int64)
        for batch in batches:
            for raw in as_bytes(batch.column(0)):
                counts += np.bincount(prefix_codes(word_numbers(spaced_words(raw)), width), minlength=CODES)
        codes = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts[codes])], names=["code", "n"])

    found = docs.select("text").mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n")).collect()
    counts = np.zeros(CODES, np.int64)  # one row for each code at most
    for code, n in found:
        counts[code] = n
    return counts


SETTLED = "bucket int, part int, keys binary, crcs binary, chunks binary, sizes binary, flags binary"
FLAGS = "_key bigint, _crc bigint, _flags array<struct<part: int, flags: binary>>"
SENT = "part int, chunk bigint, labels binary, keys binary, crcs binary, counts binary"


def _send(docs: DataFrame, parts: Parts, width: int) -> DataFrame:
    """The suffixes by part, packed, and as rows of negative parts the repeats that a chunk shows by itself."""
    def packed(keys: list[int], crcs: list[int], found: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple]:
        sizes = np.array([len(labels) for labels, _ in found])
        labels, codes = (np.concatenate(v) for v in zip(*found, strict=True))
        owner = np.repeat(np.arange(len(keys)), sizes)
        keys, crcs = np.array(keys, np.int64), np.array(crcs, np.uint32)
        repeated = _in_earlier(labels, keys[owner])
        chunk = zlib.crc32(crcs.tobytes(), zlib.crc32(keys.tobytes()))
        rows = []
        held = np.flatnonzero(np.bincount(owner[repeated], minlength=len(keys)))
        ends = np.cumsum(sizes)
        if len(held):
            bits = [np.packbits(repeated[ends[i] - sizes[i]:ends[i]]).tobytes() for i in held]
            rows.append((WITHIN - chunk % SPREAD, chunk, b"".join(bits), keys[held].tobytes(), crcs[held].tobytes(),
                         np.array([len(b) for b in bits], np.uint32).tobytes()))
        labels, owner = labels[~repeated], owner[~repeated]
        part = parts.of(labels, codes[~repeated])
        order = np.argsort(part, kind="stable")
        numbers, begins = np.unique(part[order], return_index=True)
        for number, at in zip(numbers.tolist(), np.split(order, begins[1:]), strict=True):
            owners, counts = np.unique(owner[at], return_counts=True)
            rows.append((number, chunk, labels[at].tobytes(), keys[owners].tobytes(), crcs[owners].tobytes(),
                         counts.astype(np.uint32).tobytes()))
        return rows

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, crcs, found, size = [], [], [], 0
        for key, raw in _documents(batches):
            labels, codes = suffix_labels(spaced_words(raw), width)
            if len(labels):
                keys.append(NO_KEY if key is None else key)
                crcs.append(zlib.crc32(raw))
                found.append((labels, codes))
                size += len(labels)
            if size >= CHUNK:
                yield _batch(packed(keys, crcs, found))
                keys, crcs, found, size = [], [], [], 0
        if found:
            yield _batch(packed(keys, crcs, found))

    return docs.mapInArrow(send, SENT)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes | None]]:
    for batch in batches:
        yield from zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), strict=True)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    part, chunk, *packed = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(part, pa.int32()), pa.array(chunk, pa.int64()), *[pa.array(v, pa.binary()) for v in packed]],
        names=["part", "chunk", "labels", "keys", "crcs", "counts"])


def _columns(table: pa.Table, **kinds: type) -> Iterator[np.ndarray]:
    """The packed numbers of several rows, one after another."""
    return (np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in kinds.items())


def _slices(packed: bytes, sizes: np.ndarray) -> list[bytes]:
    ends = np.cumsum(sizes, dtype=np.int64)
    return [packed[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]


def _settle_part(buckets: int, part: int, table: pa.Table) -> pa.Table:
    """The documents of a part that have repeats, by bucket, with a bit for each of their suffixes in it."""
    keys, crcs, counts = _columns(table, keys=np.int64, crcs=np.uint32, counts=np.uint32)
    counts = counts.astype(np.int64)
    packed = b"".join(table.column("labels").to_pylist())
    chunks = np.repeat(table.column("chunk").to_numpy(), [len(v) // 8 for v in table.column("keys").to_pylist()])
    if part <= WITHIN:
        held, flags = np.arange(len(keys)), _slices(packed, counts)
    else:
        repeated = _in_earlier(np.frombuffer(packed, np.uint64), np.repeat(keys, counts))
        before, ends = np.append(0, np.cumsum(repeated)), np.cumsum(counts)
        held = np.flatnonzero(before[ends] > before[ends - counts])
        flags = [np.packbits(repeated[ends[i] - counts[i]:ends[i]]).tobytes() for i in held]
    bucket = (_mixed(keys[held].view(np.uint64) ^ crcs[held]) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    numbers, begins = np.unique(bucket[order], return_index=True)
    rows = [(number, max(part, WITHIN), keys[held[at]].tobytes(), crcs[held[at]].tobytes(), chunks[held[at]].tobytes(),
             np.array([len(flags[i]) for i in at], np.uint32).tobytes(), b"".join(flags[i] for i in at))
            for number, at in zip(numbers.tolist(), np.split(order, begins[1:]), strict=True)] if len(order) else []
    return pa.Table.from_pylist([dict(zip(_SETTLED.names, row, strict=True)) for row in rows], _SETTLED)


_SETTLED = pa.schema([("bucket", pa.int32()), ("part", pa.int32()),
                      *((n, pa.binary()) for n in ("keys", "crcs", "chunks", "sizes", "flags"))])


def _gather(table: pa.Table) -> pa.Table:
    """One row for each document of a bucket, with its bits from all parts.

    Equal rows of the input may have been judged in several chunks. Each chunk
    has the whole answer, and the one with the least number gives it.
    """
    found: dict[tuple[int, int], tuple[int, list[dict]]] = {}
    for part, row in zip(table.column("part").to_pylist(), range(len(table)), strict=True):
        one = table.slice(row, 1)
        keys, crcs, chunks, sizes = _columns(one, keys=np.int64, crcs=np.uint32, chunks=np.int64, sizes=np.uint32)
        flags = _slices(one.column("flags")[0].as_py(), sizes.astype(np.int64))
        for key, crc, chunk, bits in zip(keys.tolist(), crcs.tolist(), chunks.tolist(), flags, strict=True):
            least, parts = found.get((key, crc), (chunk + 1, []))
            if chunk < least:
                least, parts = chunk, []
                found[key, crc] = least, parts
            if chunk == least:
                parts.append({"part": part, "flags": bits})
    return pa.table({"_key": pa.array([k for k, _ in found], pa.int64()), "_crc": pa.array([c for _, c in found], pa.int64()),
                     "_flags": pa.array([parts for _, parts in found.values()],
                                        pa.list_(pa.struct([("part", pa.int32()), ("flags", pa.binary())])))})


def covered_words(words: list[bytes], width: int, parts: Parts, flags: dict[int, bytes]) -> np.ndarray:
    """For each word whether a repeat covers it; ``flags`` has the bits of the document's suffixes by part."""
    labels, codes = suffix_labels(words, width)
    repeated = np.zeros(len(labels), bool)
    if WITHIN in flags:
        repeated = np.unpackbits(np.frombuffer(flags[WITHIN], np.uint8), count=len(labels)).astype(bool)
    open_ = np.flatnonzero(~repeated)
    part = parts.of(labels[open_], codes[open_])
    for number, bits in flags.items():
        if number != WITHIN:
            at = open_[part == number]
            repeated[at] = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(at)).astype(bool)
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(repeated)
    change[starts] += 1
    change[starts + width] -= 1
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 13) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept``: the words that no earlier document has in a run.

    A word goes when it lies in ``width`` consecutive words that also stand
    in a document with a lesser ``key`` (a whole number). Words are what
    white space separates; ``kept`` joins those that stay by single spaces.
    Repeats within one document stay, and so do those between rows of the same
    key. A row without a key counts as later than all with one. A null text
    has no words. The input is judged as it is, not what is left of it. It must
    give the same rows in the same order when it is read again, as files do.
    """
    slim = docs.select(named(key).cast("bigint").alias("key"), named(text).cast("string").alias("text"))
    parts = Parts(_prefix_counts(slim, width))
    buckets = parts.count

    def settle_part(key: tuple, table: pa.Table) -> pa.Table:
        return _settle_part(buckets, key[0].as_py(), table)

    flags = (_send(slim, parts, width).groupBy("part").applyInArrow(settle_part, SETTLED)
             .groupBy("bucket").applyInArrow(_gather, FLAGS))
    row_key, crc, found = unused(docs, "_key", "_crc", "_flags")
    joined = docs.join(flags.toDF(row_key, crc, found),
                       (F.coalesce(named(key).cast("bigint"), F.lit(NO_KEY)) == F.col(row_key))
                       & (F.crc32(named(text).cast("string")) == F.col(crc)), "left")

    def prepare():
        def compute(texts, found):
            counts, removed, kept = [], [], []
            for raw, rows in zip(as_bytes(texts), found, strict=True):
                words = spaced_words(raw)
                counts.append(len(words))
                if rows.is_valid:
                    covered = covered_words(words, width, parts, {r["part"]: r["flags"] for r in rows.as_py()})
                    words = [w for w, gone in zip(words, covered.tolist(), strict=True) if not gone]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            return counts, removed, kept

        return compute

    return add_columns(joined, "n_words bigint, n_removed bigint, kept string", prepare,
                       named(text).cast("string"), F.col(found)).drop(row_key, crc, found)
