"""A record topic read as a stream, with every log position checked."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyspan.sources.records import POSITION, EnvelopeError, validated_records
from keyspan.sources.topics import is_committed
from keyspan.streaming.state import HighWater, SeenRows, previous_snapshot, publish_snapshot, without


class ValidRecords:
    """``foreachBatch`` handler: every record once, into a topic folder laid out by batch and day.

    Exact repeats are skipped, in whatever batch they arrive. A log position
    with two different rows is an error, and its batch is not written. A batch
    is compared with the stored records of its own days. Only records that lie
    behind their log's largest offset and are no such repeats are looked up
    among all stored positions.
    """

    def __init__(self, folder: str, state_dir: str):
        self.stored = SeenRows(folder, "timestamp", 0)
        self.marks_dir = f"{state_dir}/high-water"
        self.high_water = HighWater(["topic", "partition"], "offset")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if is_committed(spark, self.marks_dir, batch_id):
            return
        records = validated_records(batch, batch.schema)
        marks = previous_snapshot(spark, self.marks_dir, batch_id, self.high_water.schema(records))
        new = without(records, self.stored.near(records, batch_id, records.schema), records.columns).persist()
        try:
            behind = without(new, self.high_water.unseen(new, marks), POSITION)
            if not behind.isEmpty():
                taken = behind.join(self.stored.before(spark, batch_id, records.schema), POSITION, "left_semi").first()
                if taken:
                    raise EnvelopeError(f"log position {tuple(taken[c] for c in POSITION)} carries two different rows")
            self.stored.add(new, batch_id)
            publish_snapshot(self.high_water.advance(marks, new), self.marks_dir, batch_id)
        finally:
            new.unpersist()
