"""The dedupe rule on a stream, with late records forwarded as in the table job.

:class:`IncrementalDedupe` serves logs that are read in arrival order and have
a retention. Each micro-batch is deduped against itself and against the stored
sightings (:func:`keyspan.operators.dedupe.flag_duplicates` with a ``context``).
It adds its own sightings to them; days that no longer count are dropped.

:class:`RevisedDedupe` needs no order of delivery. A record may arrive after
records that it precedes, and so turn one that was already written into a
duplicate. Such records are withdrawn: their positions go to a second folder,
and :func:`read_revised` leaves them out.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from keyspan.functions.columns import col, epoch_ms, floor_div
from keyspan.operators.dedupe import DEFAULT_DURATION_MS, DEFAULT_RETENTION_MS, flag_duplicates, window_bounds
from keyspan.operators.running import join_on_keys
from keyspan.sources.growing import GrowingTable
from keyspan.sources.topics import fan_out, publish_atomic, read_topic_folder, remove_own_dir
from keyspan.sources.versions import VersionedTables
from keyspan.streaming.state import DAY_MS, KEPT_VERSIONS, HighWater, SeenRows, without


class IncrementalDedupe:
    """A ``foreachBatch`` handler applying the dedupe rule across micro-batches.

    Parameters mirror :func:`flag_duplicates`; ``sinks`` are the topic folders
    that receive the kept records (the first is computed, the rest copied);
    ``state_dir`` holds the sightings and delivered offsets, committed together;
    identical rows within a batch count once and ``high_water`` skips repeats
    delivered by earlier batches.
    """

    def __init__(self, sinks: Sequence[str], state_dir: str, id: Column | str, ts: str,
                 order: Sequence[str], high_water: HighWater, scope: Sequence[str] = (),
                 duration_ms: int = DEFAULT_DURATION_MS, retention_ms: int = DEFAULT_RETENTION_MS):
        window_bounds(duration_ms)
        self.sinks = list(sinks)
        self.state_dir = state_dir.rstrip("/")
        self.id = id
        self.ts = ts
        self.order = list(order)
        self.scope = list(scope)
        self.duration_ms = duration_ms
        self.retention_ms = int(retention_ms)
        self.high_water = high_water
        self.tables: VersionedTables | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.tables = self.tables or VersionedTables(spark, self.state_dir)
        self.tables.spark = spark
        if self.tables.has(batch_id):
            return  # a retry of a batch whose outputs and state are committed
        before = batch_id - 1
        if batch_id > 0 and not self.tables.has(before):
            raise FileNotFoundError(f"no state of batch {before} in {self.state_dir}")
        id_type = batch.select(col(self.id)).schema[0].dataType
        # text can be long; its digest is kept and compared instead
        compared = F.unhex(F.sha2(col(self.id).cast("binary"), 256)) if isinstance(id_type, StringType) else col(self.id)
        marks = self.tables.read("high-water", self.high_water.schema(batch), before)
        # repeats are removed before the batch is kept, so that all later steps read each record once
        records = (self.high_water.unseen(batch, marks).distinct().withColumn("__ks_eid", compared)
                   .withColumn("__ks_t", epoch_ms(F.col(self.ts), batch.schema[self.ts].dataType)))
        sightings = GrowingTable(self.tables, "sightings", StructType(
            [batch.schema[c] for c in self.scope]
            + [StructField("id", records.schema["__ks_eid"].dataType), StructField("t", LongType())]),
            floor_div(F.col("t"), DAY_MS))
        context = sightings.read(before)
        records = records.persist()
        stage = f"{self.state_dir}/_stage/{batch_id}-{uuid.uuid4().hex}"
        try:
            flagged = flag_duplicates(records.drop("__ks_t"), "__ks_eid", self.ts, self.order, self.duration_ms,
                                      scope=self.scope, retention_ms=self.retention_ms, context=context,
                                      out="__ks_dup", stage_dir=stage)
            fan_out(flagged.where(~F.col("__ks_dup")).drop("__ks_dup", "__ks_eid"), self.sinks, batch_id)
            new = (records.where(F.col("__ks_eid").isNotNull() & F.col("__ks_t").isNotNull())
                   .select(*self.scope, F.col("__ks_eid").alias("id"), F.col("__ks_t").alias("t")).distinct())
            add, drop = sightings.changes(new, before, self._expired(sightings, before), self._needed)
            self.tables.commit(batch_id, add=add, drop=drop,
                               replace={"high-water": self.high_water.advance(marks, records)})
            self.tables.remove_replaced(KEPT_VERSIONS)
        finally:
            records.unpersist()
            remove_own_dir(spark, stage)

    def _expired(self, sightings: GrowingTable, version: int) -> list[int]:
        """Days that lie further behind every scope's newest sighting than the retention."""
        days = sightings.days(version)
        if len(days) < 2:
            return []
        newest = sightings.read(version).groupBy(*self.scope).agg(F.max("t").alias("t"))
        oldest = newest.agg(F.min(floor_div(F.col("t") - self.retention_ms, DAY_MS))).first()[0]
        return [day for day in days if day < oldest]

    def _needed(self, sightings: DataFrame) -> DataFrame:
        """Without repeats and sightings further behind their scope's newest one than the retention."""
        newest = sightings.groupBy(*self.scope).agg(F.max("t").alias("__ks_newest"))
        kept = F.col("t") >= F.col("__ks_newest") - self.retention_ms
        return join_on_keys(sightings.distinct(), newest, self.scope).where(kept).drop("__ks_newest")


class RevisedDedupe:
    """A ``foreachBatch`` handler for the rule without retention, over records delivered in any order.

    ``identity`` names the columns that tell records apart; a record seen
    before, in this batch or an earlier one, is skipped. A batch is judged
    together with the earlier records of the days its windows reach. Its own
    records that are no duplicates go to ``sink``; earlier ones that have
    become duplicates go to ``withdrawn``.
    """

    def __init__(self, sink: str, withdrawn: str, state_dir: str, id: str, ts: str, order: Sequence[str],
                 identity: Sequence[str], duration_ms: int = DEFAULT_DURATION_MS):
        self.sink = sink
        self.withdrawn = withdrawn
        self.id = id
        self.ts = ts
        self.order = list(order)
        self.identity = list(identity)
        self.duration_ms = duration_ms
        self.seen = SeenRows(f"{state_dir}/records", ts, max(window_bounds(duration_ms)))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.seen.has(batch.sparkSession, batch_id):
            return
        # "__ks_kept" is the verdict of a record's own batch, null for new records
        records = batch.distinct().withColumn("__ks_kept", F.lit(None).cast("boolean"))
        narrow = list(dict.fromkeys([*self.identity, *self.order, self.ts, self.id, "__ks_kept"]))
        earlier = self.seen.near(records, batch_id, records.select(*narrow).schema)
        together = without(records, earlier, self.identity).unionByName(earlier, allowMissingColumns=True)
        judged = flag_duplicates(together, self.id, self.ts, self.order, self.duration_ms, out="__ks_dup").persist()
        try:
            new = judged.where(F.col("__ks_kept").isNull()).withColumn("__ks_kept", ~F.col("__ks_dup"))
            publish_atomic(new.where("__ks_kept").select(*batch.columns), self.sink, batch_id)
            publish_atomic(judged.where("__ks_kept AND __ks_dup").select(*self.identity), self.withdrawn, batch_id)
            self.seen.add(new.select(*narrow), batch_id)
        finally:
            judged.unpersist()


def read_revised(spark: SparkSession, sink: str, withdrawn: str, schema: StructType,
                 identity: Sequence[str]) -> DataFrame:
    """The records in ``sink`` that no later batch has withdrawn."""
    gone = read_topic_folder(spark, withdrawn, StructType([schema[c] for c in identity]))
    return without(read_topic_folder(spark, sink, schema), gone, identity)
