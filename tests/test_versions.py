"""Tables committed together, and the runs of the dedupe that build on them."""

import os

import pytest
from pyspark.sql import functions as F

from keyspan.plans import ledger_jobs
from keyspan.plans.common import input_topic, table
from keyspan.plans.ledger_jobs import dedupe_incremental, live_sightings, merge_sightings_ledger, open_ledger
from keyspan.plans.topic_dedupe import dedupe_topic
from keyspan.sources import versions
from keyspan.sources.versions import VersionedTables

ROW = "n int, day long"


def rows(frame):
    return sorted(r["n"] for r in frame.collect())


def numbers(spark, *pairs):
    return spark.createDataFrame(pairs, ROW)


def test_days_are_replaced_in_place(spark, scratch):
    tables = VersionedTables(spark, f"{scratch}/tables")
    assert rows(tables.read("a", "n int")) == []
    tables.commit(0, replace={"a": numbers(spark, (1, 10), (2, 10), (3, 11)), "b": numbers(spark, (7, 0)).drop("day")})
    before = tables.read("a", "n int")
    tables.commit(1, add={"b": numbers(spark, (8, 0)).drop("day")}, replace={"a": numbers(spark, (4, 11), (5, 12))})
    assert rows(before) == [1, 2, 3]
    assert rows(tables.read("a", "n int")) == [1, 2, 4, 5]
    assert rows(tables.read("a", "n int", version=0)) == [1, 2, 3]
    assert rows(tables.read("a", "n int", days={10, 12})) == [1, 2, 5]
    assert rows(tables.read("b", "n int")) == [7, 8]
    assert rows(tables.read("b", "n int", added=True)) == [8]


def test_a_retried_or_slower_commit_changes_nothing(spark, scratch, monkeypatch):
    tables = VersionedTables(spark, f"{scratch}/tables")
    assert tables.commit(0, add={"a": numbers(spark, (1, 1))})
    assert not tables.commit(0, add={"a": numbers(spark, (2, 1))})
    monkeypatch.setattr(VersionedTables, "has", lambda self, version: False)  # the other writer commits in between
    assert not tables.commit(0, add={"a": numbers(spark, (3, 1))})
    monkeypatch.undo()
    assert rows(tables.read("a", "n int")) == [1]


def test_a_crash_between_two_tables_shows_neither(spark, scratch):
    tables = VersionedTables(spark, f"{scratch}/tables")
    tables.commit(0, add={"a": numbers(spark, (1, 1)), "b": "a"})
    failing = numbers(spark, (2, 1)).withColumn("n", F.raise_error(F.lit("stopped for the test")).cast("int"))
    with pytest.raises(Exception, match="stopped for the test"):
        tables.commit(1, add={"a": numbers(spark, (2, 1)), "b": failing})
    assert rows(tables.read("a", "n int")) == rows(tables.read("b", "n int")) == [1]
    assert len(os.listdir(f"{scratch}/tables/a")) == 1
    assert tables.commit(1, add={"a": numbers(spark, (2, 1)), "b": "a"})
    assert rows(tables.read("a", "n int")) == rows(tables.read("b", "n int")) == [1, 2]


def test_compaction_keeps_files_few(spark, scratch):
    tables = VersionedTables(spark, f"{scratch}/tables")
    for n in range(6):
        tables.commit(n, add={"a": numbers(spark, (n, 0)).drop("day")})
    early = tables.read("a", "n int")
    tables.compact("a", "n int", files=1)
    assert len(tables.read("a", "n int").inputFiles()) == 1
    assert rows(tables.read("a", "n int")) == rows(early) == list(range(6))
    tables.commit(7, add={"a": numbers(spark, (7, 0)).drop("day")})
    assert len(tables.unused(keep=2)) == 6


def test_second_run_sees_the_sightings_of_the_first(spark, data_dir, scratch):
    folder, state = os.path.join(data_dir, "sf0.001"), f"{scratch}/state"
    first = dedupe_incremental(spark, folder, state=state)
    again = dedupe_incremental(spark, folder, state=state, run=1)
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
    second = dedupe_incremental(spark, folder, state=state)
    # only records without an id, and those too late for their own sighting, pass twice
    newest = VersionedTables(spark, state).read("newest", ledger_jobs.NEWEST).withColumnRenamed("t", "newest")
    recent = second.join(newest, "partition").where(F.col("timestamp") >= F.col("newest") - F.expr("INTERVAL 60 MINUTES"))
    assert recent.where(F.col("value").isNotNull()).count() == 0
    assert first.join(newest, "partition").where(
        F.col("value").isNotNull() & (F.col("timestamp") >= F.col("newest") - F.expr("INTERVAL 60 MINUTES"))).count() > 0


def test_a_run_that_stops_is_done_again(spark, data_dir, scratch, monkeypatch):
    folder, state = os.path.join(data_dir, "sf0.001"), f"{scratch}/state"

    def stop(*_):
        raise InterruptedError("stopped for the test")

    open_ledger(spark, folder, state)
    monkeypatch.setattr(versions, "publish_atomic", stop)
    with pytest.raises(InterruptedError):
        dedupe_incremental(spark, folder, state=state, run=1)
    monkeypatch.undo()
    assert VersionedTables(spark, state).newest() == 0
    expected = dedupe_incremental(spark, folder).collect()
    assert sorted(map(str, dedupe_incremental(spark, folder, state=state, run=1).collect())) == sorted(map(str, expected))


def test_merging_twice_gives_the_same_ledger(spark, data_dir, scratch):
    folder, state = os.path.join(data_dir, "sf0.001"), f"{scratch}/state"
    once = sorted(map(str, merge_sightings_ledger(spark, folder, batch_id=900, state=state).collect()))
    assert sorted(map(str, merge_sightings_ledger(spark, folder, batch_id=900, state=state).collect())) == once


def test_a_run_reads_only_days_within_the_retention(spark, data_dir, scratch):
    folder, state = os.path.join(data_dir, "sf0.001"), f"{scratch}/state"
    merge_sightings_ledger(spark, folder, state=state)
    tables = VersionedTables(spark, state)
    newest = tables.read("newest", ledger_jobs.NEWEST)
    days = {t.timestamp() // 86_400 for r in newest.collect() for t in (r["t"],)}
    read = {int(f.split("/day=")[1].split("/")[0]) for f in live_sightings(tables, 1).inputFiles()}
    every = {int(f.split("/day=")[1].split("/")[0]) for f in tables.read("ledger", ledger_jobs.LEDGER).inputFiles()}
    assert read <= {d - k for d in days for k in (0, 1)} and read < every


def test_dedupe_run_again_adds_no_copy(spark, data_dir, scratch):
    folder, output = os.path.join(data_dir, "sf0.001"), f"{scratch}/output"
    first = dedupe_topic(spark, folder, output=output).count()
    assert dedupe_topic(spark, folder, output=output).count() == first
    tables = VersionedTables(spark, output)
    assert tables.newest() == 0
    schema = input_topic(spark, folder).schema
    assert tables.read("rekeyed-topic", schema).count() == tables.read("topic-output", schema).count() == first
    assert table(spark, folder, "topic_records").count() > first


def test_texts_go_through_one_shuffle_into_the_ledger(spark, data_dir, scratch, monkeypatch):
    seen = []
    merge = ledger_jobs.merge_ledger
    monkeypatch.setattr(ledger_jobs, "merge_ledger", lambda *given: seen.append(merge(*given)) or seen[-1])
    merge_sightings_ledger(spark, os.path.join(data_dir, "sf0.001"), state=f"{scratch}/state")
    assert seen[0]._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
