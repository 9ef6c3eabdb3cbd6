"""The dedupe, join and re-key jobs between any source and any sink.

One definition serves files and a message broker, as a batch or continuously::

    records = read_kafka(spark, servers, "shop.orders.v1", streaming=True, text=False)
    run_dedupe(records, lambda rows, batch: write_kafka(rows, servers), run_dir, continuous=True)

``send(rows, batch_id)`` gets rows with the ``topic`` they are for. They are
written to ``run_dir`` first, so a retry sends the same rows under the same
batch id. A sink that cannot tell a retry, such as a broker, may then receive a
batch twice. Each job returns the started query of a stream, and None for tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from keyspan.plans.common import DURATION_MS, JOIN_WINDOW_MS, REKEY_PARTITIONS, RETENTION_MS
from keyspan.plans.join_jobs import JOINED_SCHEMA, checkout_payment_pairs
from keyspan.plans.log_jobs import REKEYED_SCHEMA, rekeyed
from keyspan.plans.topic_dedupe import project_dedupe
from keyspan.sources.topics import batch_dir, new_run_dir, publish_once
from keyspan.streaming.dedupe_stream import IncrementalDedupe
from keyspan.streaming.join_stream import JoinTopics, both_sides
from keyspan.streaming.rekey_stream import RekeyToTopic
from keyspan.streaming.runner import start_batches
from keyspan.streaming.state import HighWater

Send = Callable[[DataFrame, int], object]

OUTPUT_TOPICS = ("rekeyed-topic", "topic-output")


def addressed(rows: DataFrame, topics: Sequence[str] = OUTPUT_TOPICS) -> DataFrame:
    """One row for each of ``rows`` and output topic; the other columns stay as they are."""
    return rows.select(F.explode(F.array(*map(F.lit, topics))).alias("topic"),
                       *[c for c in rows.columns if c != "topic"])


def join_bytes(left: Column, right: Column) -> Column:
    """The joined record value ``left=<l>, right=<r>`` of two values in bytes."""
    return F.concat(F.lit(b"left="), left, F.lit(b", right="), right)


def _typed_like(schema: StructType, records: DataFrame) -> StructType:
    """``schema`` with the types that ``records`` has for key and value."""
    return StructType([StructField(f.name, records.schema[f.name].dataType if f.name in ("key", "value") else f.dataType)
                       for f in schema.fields])


def _run(records: DataFrame, whole: Callable[[], DataFrame], each: Callable[[DataFrame, int], None], folder: str,
         schema: StructType, send: Send, run_dir: str, continuous: bool) -> StreamingQuery | None:
    """Write a table's result ``whole()``, or what ``each`` makes of a stream's batches, to ``folder`` and send it."""
    def forward(batch: DataFrame, batch_id: int) -> None:
        send(batch.sparkSession.read.schema(schema).parquet(batch_dir(folder, batch_id))
             .select(*schema.fieldNames()), batch_id)

    def handle(batch: DataFrame, batch_id: int) -> None:
        each(batch, batch_id)
        forward(batch, batch_id)

    if records.isStreaming:
        return start_batches(records, handle, f"{run_dir}/checkpoint", continuous)
    publish_once(records.sparkSession, folder, whole)
    forward(records, 0)
    return None


def run_dedupe(records: DataFrame, send: Send, run_dir: str, topics: Sequence[str] = OUTPUT_TOPICS,
               continuous: bool = False) -> StreamingQuery | None:
    """Dedupe ``records``, a table or a stream, and send what is kept to each of ``topics``."""
    folder = f"{run_dir}/kept"
    judge = IncrementalDedupe([folder], f"{run_dir}/state", "value", "timestamp", ["offset"],
                              HighWater(["topic", "partition"], "offset"), ["partition"], DURATION_MS, RETENTION_MS)

    def deliver(kept: DataFrame, batch_id: int) -> None:
        send(addressed(kept.select("key", "value", F.col("partition").alias("source_partition"),
                                   F.col("offset").alias("source_offset")), topics), batch_id)

    def whole() -> DataFrame:
        return project_dedupe(records, stage_dir=f"{new_run_dir(records.sparkSession, 'run_dedupe')}/stage")

    return _run(records, whole, judge, folder, records.schema, deliver, run_dir, continuous)


def run_join(left: DataFrame, right: DataFrame, send: Send, run_dir: str, topic: str = "joined",
             window_ms: int = JOIN_WINDOW_MS, continuous: bool = False) -> StreamingQuery | None:
    """Join two record sets, both tables or both streams, whose keys and values are bytes, and send the pairs to ``topic``.

    Pairs have equal keys and times at most ``window_ms`` apart. A key is
    compared byte for byte; a null key or value has no partner.
    """
    folder = f"{run_dir}/{topic}"
    return _run(both_sides(left, right), lambda: checkout_payment_pairs(left, right, window_ms, True, join_bytes),
                JoinTopics(folder, f"{run_dir}/state", window_ms, join_bytes), folder, _typed_like(JOINED_SCHEMA, left),
                lambda pairs, batch_id: send(addressed(pairs, [topic]), batch_id), run_dir, continuous)


def run_rekey(records: DataFrame, send: Send, run_dir: str, topics: Sequence[str] = OUTPUT_TOPICS,
              continuous: bool = False) -> StreamingQuery | None:
    """Make each record's value its key and send it to each of ``topics``.

    No record is dropped; a null value gives a null key.
    """
    folder = f"{run_dir}/rekeyed"
    return _run(records, lambda: rekeyed(records.distinct()),
                RekeyToTopic(folder, f"{run_dir}/state", REKEY_PARTITIONS), folder, _typed_like(REKEYED_SCHEMA, records),
                lambda rows, batch_id: send(addressed(rows, topics), batch_id), run_dir, continuous)
