"""Add columns computed in Python to a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def named(name: str) -> Column:
    """The column of exactly this name, also when it holds dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(frame: DataFrame, names: Sequence[str]) -> list[Column]:
    """The columns of ``frame`` but for those named like one of ``names`` in any case."""
    taken = {n.lower() for n in names}
    return [named(c) for c in frame.columns if c.lower() not in taken]


def unused(frame: DataFrame, *names: str) -> list[str]:
    """``names``, with underscores added where a column of ``frame`` has one of them in any case."""
    taken, end = {c.lower() for c in frame.columns}, ""
    while any((n + end).lower() in taken for n in names):
        end += "_"
    return [n + end for n in names]


def add_columns(frame: DataFrame, fields: str, prepare: Callable[[], Callable[..., Sequence]],
                *inputs: Column) -> DataFrame:
    """``frame`` with the columns ``fields`` (DDL), computed from ``inputs``.

    ``prepare`` runs once per task and returns the function that turns the
    Arrow arrays of a batch into one sequence per new column. A new column
    takes the place of one that had its name. Nothing is shuffled.
    """
    added = StructType.fromDDL(fields)
    kept = frame.select(*without(frame, added.names))
    width = len(kept.columns)
    names = unused(kept, *[f"_given_{i}" for i in range(len(inputs))])
    given = frame.select(*without(frame, added.names), *[c.alias(n) for c, n in zip(inputs, names, strict=True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(added)
        compute = prepare()
        for batch in batches:
            made = compute(*batch.columns[width:])
            arrays = [v if isinstance(v, pa.Array) else pa.array(v, type=f.type)
                      for v, f in zip(made, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], *arrays],
                                             names=[*batch.schema.names[:width], *types.names])
        del compute
        release_memory()

    return given.mapInArrow(run, StructType([*kept.schema.fields, *added.fields]))


def as_bytes(column: pa.Array) -> Iterator[bytes | None]:
    """The UTF-8 bytes of each text of an Arrow string column."""
    return (v.as_py() for v in column.cast(pa.binary()))


def release_memory() -> None:
    """Give freed memory back to the system; a Python worker goes on to other tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
