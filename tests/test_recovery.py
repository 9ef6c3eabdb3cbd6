"""What survives a crash, a retry and a second writer."""

import pytest

from keyspan.operators.ledger import merge_ledger
from keyspan.sources import topics
from keyspan.streaming.dedupe_stream import RevisedDedupe, read_revised


def test_a_slower_writer_adds_no_second_copy(spark, scratch, monkeypatch):
    rows, folder = spark.range(10), f"{scratch}/topic"
    rename, others = topics._Fs.rename, []

    def beaten(self, source, target):
        if not others:
            others.append(True)
            assert topics.publish_atomic(rows, folder, 0)
        return rename(self, source, target)

    monkeypatch.setattr(topics._Fs, "rename", beaten)
    assert topics.publish_atomic(rows, folder, 0) is False
    assert topics.read_topic_folder(spark, folder, rows.schema).count() == 10


def test_a_known_sighting_keeps_its_batch(spark):
    schema = "partition int, id string, t timestamp, batch_id long"
    prior = spark.sql("SELECT 1 partition, 'a' id, timestamp'2026-06-01' t, 5L batch_id")
    new = prior.drop("batch_id").union(spark.sql("SELECT 1, 'b', timestamp'2026-06-01'"))
    assert {r["id"]: r.batch_id for r in merge_ledger(prior, new, 2).collect()} == {"a": 5, "b": 2}
    assert merge_ledger(spark.createDataFrame([], schema), new, 2).count() == 2


def test_a_late_record_withdraws_the_one_it_precedes(spark, scratch):
    def batch(*rows):
        return spark.createDataFrame(rows, "n int, id string, s long").selectExpr("n", "id", "timestamp_seconds(s) ts")

    sink, withdrawn = f"{scratch}/kept", f"{scratch}/withdrawn"
    dedupe = RevisedDedupe(sink, withdrawn, f"{scratch}/state", "id", "ts", ["ts", "n"], ["n"])
    batches = [batch((1, "a", 1000), (2, None, 1000), (3, "a", None)), batch((4, "a", 900), (1, "a", 1000)),
               batch((5, "a", 500), (3, "a", None), (2, None, 1000))]
    for number, rows in enumerate(batches):
        dedupe(rows, number)
    kept = read_revised(spark, sink, withdrawn, batches[0].schema, ["n"])
    assert sorted(r.n for r in kept.collect()) == [2, 3, 4, 5]
