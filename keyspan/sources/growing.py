"""A table by day that many small commits add to, and whose parts stay few."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from keyspan.sources.versions import DAY, VersionedTables

#: Parts of one size that a day may have before they become one part of the next size.
FAN_IN = 10


class GrowingTable:
    """Rows named ``name`` in ``tables``, laid out by ``day``, a whole number.

    New rows are small parts. When a day has ``fan_in`` of them, the next commit
    merges them into one part of the next size, and so on. A day thus keeps a
    number of parts that grows with the logarithm of the commits, and a row is
    rewritten about as often. Each size is a table of its own.
    """

    def __init__(self, tables: VersionedTables, name: str, schema: StructType, day: Column, fan_in: int = FAN_IN):
        self.tables = tables
        self.name = name
        self.schema = schema
        self.day = day
        self.fan_in = fan_in

    def _size(self, number: int) -> str:
        return f"{self.name}-{number}"

    def _parts(self, version: int) -> Counter:
        """How many parts each size and day has."""
        return Counter((int(p.name.rsplit("-", 1)[1]), p.day) for p in self.tables.parts(version)
                       if p.name.rsplit("-", 1)[0] == self.name)

    def days(self, version: int) -> set[int]:
        return {day for _, day in self._parts(version)}

    def read(self, version: int, days: Collection[int] | None = None) -> DataFrame:
        """The rows of a version; ``days`` opens only their files."""
        rows = self.tables.spark.createDataFrame([], self.schema)
        for size in sorted({size for size, _ in self._parts(version)}):
            rows = rows.unionByName(self.tables.read(self._size(size), self.schema, version, days))
        return rows

    def changes(self, new: DataFrame, version: int, expired: Collection[int] = (),
                merged: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> tuple[dict, dict]:
        """What the commit after ``version`` adds and drops to hold ``new`` too, but no ``expired`` days.

        ``merged`` may leave out rows of merged parts that are no longer needed.
        """
        parts = {part: n for part, n in self._parts(version).items() if part[1] not in expired}
        add = {self._size(0): new}
        drop = {self._size(size): list(expired) for size, _ in self._parts(version)} if expired else {}
        for size in sorted({size for size, _ in parts}):
            full = [day for (of, day), n in parts.items() if of == size and n >= self.fan_in]
            if full:
                name = self._size(size)
                add[self._size(size + 1)] = merged(self.tables.read(name, self.schema, version, full))
                drop[name] = [*drop.get(name, []), *full]
        # one file for each day, or several where a day is large
        return {name: rows.withColumn(DAY, self.day).hint("rebalance", DAY) for name, rows in add.items()}, drop
