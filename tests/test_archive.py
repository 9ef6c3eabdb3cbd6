"""The archive of the input topic: each record once, by day, in few files."""

import datetime as dt
import os
from keyspan.sources.records import RECORD_SCHEMA
from keyspan.streaming.archive import Archive, archived_records

NOON = dt.datetime(2026, 6, 1, 12, tzinfo=dt.timezone.utc)


def batch(spark, *offsets, days=0, value="v"):
    rows = [("t", 0, o, NOON + dt.timedelta(days=days, seconds=o), None, value, None) for o in offsets]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def files(folder):
    return [os.path.join(top, f) for top, _, names in os.walk(folder) for f in names if not f.startswith(".")]


def test_files_stay_few_and_every_record_is_there_once(spark, scratch):
    archive, counts = Archive(spark, scratch, fan_in=2, kept_versions=2), []
    for n in range(16):
        archive(batch(spark, n, n, max(n - 4, 0)), n)   # repeats within the batch and of an earlier one
        assert sorted(r.offset for r in archived_records(spark, scratch).collect()) == list(range(n + 1))
        counts.append(len(files(scratch)))
    assert max(counts[8:]) <= max(counts[:8]) + 6


def test_a_batch_that_is_tried_again_adds_nothing(spark, scratch):
    Archive(spark, scratch)(batch(spark, 1), 0)
    Archive(spark, scratch)(batch(spark, 1, 2), 0)
    assert archived_records(spark, scratch).count() == 1


def test_idle_batches_and_late_records(spark, scratch):
    archive = Archive(spark, scratch)
    archive(batch(spark), 0)
    archive(batch(spark, 5, days=1), 1)
    archive(batch(spark), 2)
    archive(batch(spark, 6, value=""), 3)
    archive(batch(spark, 7, value=None), 4)
    assert {(r.offset, r.value, r.day.day) for r in archived_records(spark, scratch).collect()} == {
        (5, "v", 2), (6, "", 1), (7, None, 1)}


def test_one_day_opens_only_its_files(spark, scratch):
    archive = Archive(spark, scratch)
    archive(batch(spark, 1).union(batch(spark, 2, days=1)), 0)
    one = archived_records(spark, scratch, dt.date(2026, 6, 2))
    assert [r.offset for r in one.collect()] == [2]
    assert len(one.inputFiles()) == 1
