"""Pack tokenized documents into training sequences by bounded-space online best fit.

Each task packs its documents as they come. A fixed number of sequences is
open; a bitset keyed by free space finds the one that a piece fills best. When
a new one is needed and none may be opened, the fullest closes. What is left
partly filled at the end of all tasks is packed again in the same way, as whole
blocks, so splitting the work over many tasks costs little space.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyspan.llm.columns import named, release_memory, unused
from keyspan.llm.storage import settle
from keyspan.llm.tokens import TokenCache

#: Sequences that a task keeps open.
OPEN = 1024
#: Rows that a task gives back at once, and partly filled sequences that one task packs again.
ROWS, AGAIN = 20_000, 500_000


class BestFit:
    """Online best fit with at most ``open_bins`` open bins of ``size``."""

    def __init__(self, size: int, open_bins: int = OPEN):
        self.size, self.open_bins = size, open_bins
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]
        self.free_sizes = 0  # bit f is set when an open bin has f free
        self.open = self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """The bin that takes a piece of ``length``, and the place in it."""
        fitting = self.free_sizes >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            if self.open == self.open_bins:
                self._take((self.free_sizes & -self.free_sizes).bit_length() - 1)
            free, number = self.size, self.opened
            self.opened += 1
        if free > length:
            self.by_free[free - length].append(number)
            self.free_sizes |= 1 << (free - length)
            self.open += 1
        return number, self.size - free

    def _take(self, free: int) -> int:
        bins = self.by_free[free]
        number = bins.pop()
        if not bins:
            self.free_sizes &= ~(1 << free)
        self.open -= 1
        return number


def cut(length: int, size: int) -> list[tuple[int, int]]:
    """``(start, length)`` of the pieces of a document: all of ``size`` but the first, which takes the rest."""
    first = length % size or min(length, size)
    return [(0, first), *((start, size) for start in range(first, length, size))]


PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"


def pack_documents(docs: DataFrame, tokenizer: str, text: str = "text", size: int = 2048, end: int = 0,
                   open_bins: int = OPEN) -> DataFrame:
    """A row for each piece of each document, with its place in a sequence of at most ``size`` tokens.

    A document is its text's ids by the tokenizer file ``tokenizer`` and the id
    ``end``. Only documents longer than ``size`` are cut. The other columns of
    ``docs`` stay on every piece, but for the text. Null and empty texts are
    one token. The pieces of a sequence follow one another without a gap, in no
    fixed order; sequence numbers are unique but not consecutive. A column
    named like one of the result's gives way to it.
    """
    pieces = StructType.fromDDL(PIECES)
    taken = {text.lower(), *(n.lower() for n in pieces.names)}
    kept = docs.select(*[named(c) for c in docs.columns if c.lower() not in taken])
    width = len(kept.columns)
    body, task_id, old, new, at = unused(kept, "_text", "_task", "_from", "_to", "_at")
    given = docs.select(*[named(c) for c in kept.columns], named(text).cast("string").alias(body),
                        F.spark_partition_id().cast("bigint").alias(task_id))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TokenCache(tokenizer).encode_all
        bins = BestFit(size, open_bins)
        last = end.to_bytes(4, "little")
        for batch in batches:
            task = batch.column(width + 1)[0].as_py() << 40 if len(batch) else 0
            owners, rows = [], []
            for i, ids in enumerate(encode(value.as_py() or "" for value in batch.column(width))):
                ids += last
                for k, (start, length) in enumerate(cut(len(ids) // 4, size)):
                    number, offset = bins.place(length)
                    owners.append(i)
                    rows.append((k, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]),
                                 task + number, offset))
                if len(rows) >= ROWS:
                    yield _rows(batch, width, owners, rows, pieces)
                    owners, rows = [], []
            if rows:
                yield _rows(batch, width, owners, rows, pieces)
        del encode
        release_memory()

    placed = settle(given.mapInArrow(pack, StructType([*kept.schema.fields, *pieces.fields])))
    moved = _pack_again(placed.groupBy("sequence_id").agg(F.sum("length").alias("filled")), size, open_bins).toDF(old, new, at)
    target = F.coalesce(new, "sequence_id").alias("sequence_id")
    offset = (F.col("offset") + F.coalesce(at, F.lit(0))).alias("offset")
    return placed.join(moved, F.col("sequence_id") == F.col(old), "left").select(
        *[named(c) for c in kept.columns], "piece", "start", "length", "ids_crc32", target, offset)


def _rows(batch: pa.RecordBatch, width: int, owners: list[int], rows: list[tuple],
          pieces: StructType) -> pa.RecordBatch:
    types = to_arrow_schema(pieces)
    kept = [c.take(pa.array(owners, pa.int64())) for c in batch.columns[:width]]
    made = [pa.array(v, f.type) for v, f in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays([*kept, *made], names=[*batch.schema.names[:width], *types.names])


def _pack_again(sequences: DataFrame, size: int, open_bins: int) -> DataFrame:
    """``_from, _to, _at``: where the partly filled sequences go as whole blocks."""
    partly = settle(sequences.filter(F.col("filled") < size))
    tasks = -(-partly.count() // AGAIN) or 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, first = BestFit(size, open_bins), {}
        for batch in batches:
            old, at, new = batch.column(0).to_pylist(), [], []
            for sequence, filled in zip(old, batch.column(1).to_pylist(), strict=True):
                number, offset = bins.place(filled)
                new.append(first.setdefault(number, sequence))
                at.append(offset)
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in (old, new, at)],
                                             names=["_from", "_to", "_at"])

    # Longest first within a task, which best fit fills most closely.
    spread = partly.repartition(tasks, "sequence_id").sortWithinPartitions(F.desc("filled"), "sequence_id")
    return settle(spread.mapInArrow(pack, "_from bigint, _to bigint, _at bigint"))


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
