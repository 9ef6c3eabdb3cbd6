"""Digests of long lists that no task ever holds whole."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Numbers written into one text before a new one begins.
PIECE_ITEMS = 1 << 16


def number_list_digests(rows: DataFrame) -> DataFrame:
    """Per ``name`` (binary), ``sha256`` of its ``number`` values: decimal, ascending and joined by commas.

    The rows are dealt by ranges of both columns, so a name that most rows
    share is written out by many tasks; one task then only reads the finished
    text. ``rows`` is read twice and should be a written table.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, first, numbers = None, None, []

        def piece():
            return pa.RecordBatch.from_pydict({"name": [name], "first": [first], "text": [",".join(map(str, numbers))]})

        for batch in batches:
            done = []
            for key, number in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if numbers and (key != name or len(numbers) >= PIECE_ITEMS):
                    done.append(piece())
                    numbers = []
                if not numbers:
                    name, first = key, number
                numbers.append(number)
            yield from pa.Table.from_batches(done).combine_chunks().to_batches() if done else []
        if numbers:
            yield piece()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state = None, None
        for batch in batches:
            names, digests = [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if state and key == name:
                    state.update(b"," + text.encode())
                    continue
                if state:
                    names.append(name)
                    digests.append(state.hexdigest())
                name, state = key, sha256(text.encode())
            yield pa.RecordBatch.from_pydict({"name": pa.array(names, pa.binary()), "sha256": pa.array(digests, pa.string())})
        if state:
            yield pa.RecordBatch.from_pydict({"name": [name], "sha256": [state.hexdigest()]})

    pieces = (rows.select("name", F.col("number").cast("long")).repartitionByRange("name", "number")
              .sortWithinPartitions("name", "number").mapInArrow(write, "name binary, first long, text string"))
    return (pieces.repartition("name").sortWithinPartitions("name", "first")
            .mapInArrow(digest, "name binary, sha256 string"))
