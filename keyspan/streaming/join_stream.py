"""The windowed key join of two record streams.

Both topics are read as one stream of marked records. Each micro-batch joins
its new left records with every right record so far and its new right records
with the earlier left ones, so each pair comes out once, in the batch of its
later arrival. No watermark discards a record: partitions and sides may be
read at any relative pace.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyspan.functions.columns import join_values
from keyspan.operators.join import joined_records, window_join
from keyspan.sources.topics import publish_atomic
from keyspan.streaming.state import SeenRows, without


def both_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """The records of two topics as one stream, with their ``side``."""
    return left.withColumn("side", F.lit("left")).unionByName(right.withColumn("side", F.lit("right")))


class JoinTopics:
    """``foreachBatch`` handler over :func:`both_sides`: joined records into a topic folder.

    Records with a null key or value have no partner. Exact repeats, within a
    batch or of earlier batches, count once.
    """

    def __init__(self, folder: str, state_dir: str, window_ms: int = 300_000,
                 joiner: Callable[[Column, Column], Column] = join_values):
        self.folder = folder
        self.joiner = joiner
        self.window_ms = int(window_ms)
        self.seen = SeenRows(f"{state_dir}/records", "timestamp", window_ms)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.seen.has(batch.sparkSession, batch_id):
            return
        records = batch.where(F.col("key").isNotNull() & F.col("value").isNotNull()).distinct()
        earlier = self.seen.near(records, batch_id, records.schema)
        new = without(records, earlier, ["side", "topic", "partition", "offset"]).persist()
        try:
            pairs = self._pairs(new, earlier.unionByName(new)).unionByName(self._pairs(earlier, new))
            publish_atomic(joined_records(pairs, joiner=self.joiner), self.folder, batch_id)
            self.seen.add(new, batch_id)
        finally:
            new.unpersist()

    def _pairs(self, left: DataFrame, right: DataFrame) -> DataFrame:
        return window_join(left.where(F.col("side") == "left"), right.where(F.col("side") == "right"),
                           window_ms=self.window_ms)
