"""Tables that change together and are replaced in place.

A folder holds several tables. Their rows lie in parts that are never changed
once written, and a version lists the parts that each table consists of.
Committing a version is one directory rename, so all tables of a run become
visible together or not at all, and readers see the old rows or the new ones,
never a mix. A part may hold one day, so that a commit replaces only the days it
touches and a reader opens only the days it needs.

Parts that no recent version lists stay until :meth:`VersionedTables.remove_replaced`
deletes those that the same run has written, or until their owner removes them
(:meth:`VersionedTables.unused`).
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyspan.sources.topics import (COMPRESSION, batch_dir, is_committed, list_folder, next_batch, publish_atomic, remove_own_dir)

#: A column of this name lays a table out by day; it is not part of the rows read back.
DAY = "day"
LISTING = "name string, path string, day long, version long"


class VersionedTables:
    """The tables in ``folder``; ``version`` numbers start at 0."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._own_days: dict[str, set[str]] = {}     # parts written by this object, with their days still in use
        self._own_versions: list[int] = []
        self._replaced: list[tuple[int, list[str]]] = []

    def newest(self) -> int:
        """The newest version, -1 before the first."""
        return next_batch(self.spark, f"{self.folder}/versions") - 1

    def has(self, version: int) -> bool:
        return is_committed(self.spark, f"{self.folder}/versions", version)

    def parts(self, version: int) -> list:
        """One row for each part that a version consists of, or for each of the part's days."""
        if version < 0:
            return []
        return self.spark.read.schema(LISTING).parquet(batch_dir(f"{self.folder}/versions", version)).collect()

    def read(self, name: str, schema: StructType | str, version: int | None = None,
             days: Collection[int] | None = None, added: bool = False) -> DataFrame:
        """The rows of a table, by default in its newest version.

        ``days`` opens only the parts of these days; ``added`` only what the version itself has added.
        """
        version = self.newest() if version is None else version
        paths = [f"{self.folder}/{p.path}" for p in self.parts(version)
                 if p.name == name and (days is None or p.day in days) and (not added or p.version == version)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def commit(self, version: int, add: Mapping[str, DataFrame | str] | None = None,
               replace: Mapping[str, DataFrame] | None = None,
               drop: Mapping[str, Collection[int]] | None = None) -> bool:
        """Make ``version`` from the one before it, with all changes at once.

        ``add`` gives tables further rows; the name of a table in place of rows copies what
        that table got in this commit, without computing it again. ``replace`` gives a
        table new rows in place of the old, or with a ``day`` column in place of those
        of the days it holds. ``drop`` takes the earlier rows of some days out of a table.
        Returns False, with nothing changed, if the version exists: a retry, or a writer
        that was faster.
        """
        if self.has(version):
            return False
        if version > 0 and not self.has(version - 1):
            raise ValueError(f"version {version} of {self.folder} has none before it")
        listed_before, parts, written = self.parts(version - 1), [], {}
        before = [p for p in listed_before if p.day not in (drop or {}).get(p.name, ())]
        try:
            for name, rows in {**(replace or {}), **(add or {})}.items():
                if isinstance(rows, str):
                    rows = self.spark.read.parquet(f"{self.folder}/{written[rows]}")
                written[name] = f"{name}/{version}-{uuid.uuid4().hex}"
                path = f"{self.folder}/{written[name]}"
                laid_out = DAY in rows.columns
                writer = rows.write.option("compression", COMPRESSION)
                writer = writer.partitionBy(DAY) if laid_out else writer
                writer.parquet(path)
                days = [int(d.removeprefix("day=")) for d in list_folder(self.spark, path) if d.startswith("day=")]
                if replace and name in replace:
                    before = [p for p in before if p.name != name or laid_out and p.day not in days]
                if laid_out and not days and name not in (add or {}).values():
                    remove_own_dir(self.spark, path)
                parts += ([(name, f"{written[name]}/day={d}", d, version) for d in days] if laid_out
                          else [(name, written[name], None, version)])
            listing = self.spark.createDataFrame([*map(tuple, before), *parts], LISTING).coalesce(1)
            done = publish_atomic(listing, f"{self.folder}/versions", version)
            if done:
                self._remember(version, parts, {p.path for p in listed_before} - {p.path for p in before})
            return done
        finally:
            listed = {p.path.split("/day=")[0] for p in self.parts(version)} if self.has(version) else set()
            if listed.isdisjoint(written.values()):
                for path in written.values():
                    remove_own_dir(self.spark, f"{self.folder}/{path}")

    def _remember(self, version: int, parts: list[tuple], replaced: set[str]) -> None:
        self._own_versions.append(version)
        self._replaced.append((version, sorted(replaced)))
        for _, path, _, _ in parts:
            self._own_days.setdefault(path.split("/day=")[0], set()).add(path)

    def remove_replaced(self, keep: int) -> None:
        """Delete what only versions before the newest ``keep`` list, as far as this object has written it.

        Readers of the newest ``keep`` versions go on undisturbed.
        """
        oldest = self.newest() - keep + 1
        while self._replaced and self._replaced[0][0] <= oldest:
            for path in self._replaced.pop(0)[1]:
                part = path.split("/day=")[0]
                if part in self._own_days:
                    self._own_days[part].discard(path)
                    if not self._own_days[part]:
                        del self._own_days[part]
                    remove_own_dir(self.spark, f"{self.folder}/{path if part in self._own_days else part}")
        while self._own_versions and self._own_versions[0] < oldest:
            remove_own_dir(self.spark, batch_dir(f"{self.folder}/versions", self._own_versions.pop(0)))

    def compact(self, name: str, schema: StructType | str, files: int) -> int:
        """Rewrite a table without days, whose many small parts came from as many commits, as one part of ``files`` files.

        Returns the new version. Readers of earlier versions go on undisturbed.
        """
        while True:
            version = self.newest() + 1
            if self.commit(version, replace={name: self.read(name, schema, version - 1).repartition(files)}):
                return version

    def unused(self, keep: int = 2) -> list[str]:
        """Folders of parts that the newest ``keep`` versions don't list, for their owner to remove."""
        newest = self.newest()
        used = {p.path.split("/day=")[0] for v in range(max(newest - keep + 1, 0), newest + 1) if self.has(v)
                for p in self.parts(v)}
        older = {p.path.split("/day=")[0] for v in range(max(newest - keep + 1, 0)) if self.has(v) for p in self.parts(v)}
        return sorted(f"{self.folder}/{path}" for path in older - used)
