"""The jobs between a source of bytes and a sink, without a running broker."""

import os

import pytest
from pyspark.sql import functions as F

from keyspan.plans.broker_jobs import OUTPUT_TOPICS, run_dedupe, run_join, run_rekey
from keyspan.plans.common import input_topic, join_side
from keyspan.plans.join_jobs import checkout_payment_pairs
from keyspan.plans.log_jobs import rekeyed
from keyspan.plans.topic_dedupe import project_dedupe
from keyspan.sources.kafka import sink_options, source_options
from keyspan.sources.topics import publish_atomic


def test_broker_options():
    source = source_options("broker:9092", "orders", read_committed=True)
    assert source["subscribe"] == "orders" and source["startingOffsets"] == "earliest"
    assert source["kafka.isolation.level"] == "read_committed"
    assert sink_options("broker:9092")["kafka.enable.idempotence"] == "true"
    for wrong in (lambda: source_options("", "orders"), lambda: source_options("broker:9092", ""),
                  lambda: sink_options("")):
        with pytest.raises(ValueError):
            wrong()


def test_table_and_stream_send_the_same_bytes_to_both_topics(spark, data_dir, scratch):
    text = input_topic(spark, os.path.join(data_dir, "sf0.001"))
    raw = text.select("topic", "partition", "offset", "timestamp",
                      *[F.encode(c, "UTF-8").alias(c) for c in ("key", "value")])
    raw.write.parquet(f"{scratch}/source")
    stored = spark.read.parquet(f"{scratch}/source")
    followed = spark.readStream.schema(stored.schema).parquet(f"{scratch}/source")

    def order(rows):
        return sorted(rows, key=lambda r: (r[0], r[3], r[4]))

    want = order((t, None if r["key"] is None else r["key"].encode(),
                  None if r["value"] is None else r["value"].encode(), r["partition"], r["offset"])
                 for r in project_dedupe(text).collect() for t in OUTPUT_TOPICS)
    for name, records in (("table", stored), ("stream", followed)):
        sent = f"{scratch}/{name}-sent"
        query = run_dedupe(records, lambda rows, batch: publish_atomic(rows, sent, batch), f"{scratch}/{name}")
        if query:
            query.awaitTermination()
        got = order((r[0], None if r[1] is None else bytes(r[1]), None if r[2] is None else bytes(r[2]), r[3], r[4])
                    for r in spark.read.parquet(sent).drop("batch").collect())
        assert got == want


def as_bytes(records):
    return records.select(*[F.encode(c, "UTF-8").alias(c) if c in ("key", "value") else c for c in records.columns])


def rows_of(frame, drop=()):
    """Rows as tuples in a fixed order, with bytes as text."""
    return sorted((tuple(bytes(v).decode() if isinstance(v, (bytes, bytearray)) else v for v in r)
                   for r in frame.drop(*drop).collect()), key=repr)


@pytest.mark.parametrize("streaming", [False, True])
def test_join_and_rekey_send_what_the_text_jobs_give(spark, data_dir, scratch, streaming):
    folder = os.path.join(data_dir, "sf0.001")
    left, right = (join_side(spark, folder, f"{s}_records") for s in ("left", "right"))

    def source(records, name):
        as_bytes(records).repartition(2).write.parquet(f"{scratch}/{name}")
        stored = spark.read.parquet(f"{scratch}/{name}")
        return spark.readStream.schema(stored.schema).parquet(f"{scratch}/{name}") if streaming else stored

    def sent(run, *records):
        for _ in range(2):  # the second run is a retry into the same folder
            query = run(*records, lambda rows, batch: publish_atomic(rows, f"{scratch}/{run.__name__}-sent", batch),
                        f"{scratch}/{run.__name__}")
            if query:
                query.awaitTermination()
        return spark.read.parquet(f"{scratch}/{run.__name__}-sent")

    joined = sent(run_join, source(left, "left"), source(right, "right"))
    assert {r.topic for r in joined.select("topic").distinct().collect()} == {"joined"}
    assert rows_of(joined, ["topic", "batch"]) == rows_of(checkout_payment_pairs(left, right))
    again = sent(run_rekey, source(left, "records"))
    for topic in OUTPUT_TOPICS:
        assert rows_of(again.where(F.col("topic") == topic), ["topic", "batch"]) == rows_of(rekeyed(left))


def test_a_table_job_can_be_retried_in_its_folder(spark, data_dir, scratch):
    records = as_bytes(input_topic(spark, os.path.join(data_dir, "sf0.001"))).drop("producer_id")
    batches = []
    for _ in range(2):
        run_dedupe(records, lambda rows, batch: batches.append((batch, rows.count())), f"{scratch}/run")
    assert batches[0] == batches[1] and batches[0][1] > 0
