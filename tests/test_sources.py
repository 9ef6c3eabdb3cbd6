"""Reading, validating and publishing record topics."""

import os

import pytest
from pyspark.sql import functions as F

from keyspan.sources.records import (RECORD_SCHEMA, EnvelopeError, check_schema, conflicting_positions,
                                     validated_records)
from keyspan.sources.topics import (PublishAborted, append, publish_atomic, read_topic_folder, write_idempotent)

BASE = 1_700_000_000_000


def records(spark, rows):
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, ms long, key string, "
                                     "value string, producer_id long")
    return df.withColumn("timestamp", F.timestamp_millis("ms")).select(*RECORD_SCHEMA.fieldNames())


# three records with different keys and one value, as one committed batch
MONDAY = [("in", 0, 0, BASE, "0", "Monday Kafka", None), ("in", 0, 1, BASE, "1", "Monday Kafka", None),
          ("in", 0, 2, BASE, "2", "Monday Kafka", None)]


def test_schema_mismatch_fails(spark):
    df = records(spark, MONDAY).withColumn("offset", F.col("offset").cast("int"))
    with pytest.raises(EnvelopeError):
        check_schema(df, RECORD_SCHEMA)
    with pytest.raises(EnvelopeError):
        check_schema(records(spark, MONDAY).drop("key"), RECORD_SCHEMA)


def test_repeats_count_once_and_conflicts_fail(spark):
    rows = MONDAY + [MONDAY[0]]
    assert validated_records(records(spark, rows)).count() == 3
    bad = rows + [("in", 0, 1, BASE, "1", "another value", None)]
    assert conflicting_positions(records(spark, bad)).count() == 1
    with pytest.raises(EnvelopeError):
        validated_records(records(spark, bad))
    # null and empty stay distinct, so they conflict too
    nulls = [("in", 0, 5, BASE, None, "v", None), ("in", 0, 5, BASE, "", "v", None)]
    assert conflicting_positions(records(spark, nulls)).count() == 1


def test_publish_commit_abort_and_failure(spark, scratch):
    folder = os.path.join(scratch, "topic")
    assert publish_atomic(records(spark, MONDAY), folder, batch_id=0)
    with pytest.raises(PublishAborted):
        publish_atomic(records(spark, MONDAY), folder, batch_id=1, abort=True)
    failing = records(spark, MONDAY).withColumn("value", F.raise_error(F.lit("boom")))
    with pytest.raises(Exception):
        publish_atomic(failing, folder, batch_id=2)
    visible = read_topic_folder(spark, folder, RECORD_SCHEMA)
    assert sorted(r["key"] for r in visible.collect()) == ["0", "1", "2"]
    assert not os.listdir(os.path.join(folder, "_staging"))


def test_retried_write_adds_no_copy(spark, scratch):
    folder = os.path.join(scratch, "topic")
    assert write_idempotent(records(spark, MONDAY), folder, batch_id=7)
    assert not write_idempotent(records(spark, MONDAY), folder, batch_id=7)
    assert read_topic_folder(spark, folder, RECORD_SCHEMA).count() == 3


def test_cluster_conf_sizes_shuffles():
    from keyspan.session import cluster_conf
    size = 100 * 1024 ** 4
    conf = cluster_conf(size, cores=8000, checkpoint_dir="hdfs:///shared/ckpt")
    reduce_tasks = int(conf["spark.sql.shuffle.partitions"])
    map_tasks = size / int(conf["spark.sql.files.maxPartitionBytes"])
    assert reduce_tasks * map_tasks < 3e9
    assert size / reduce_tasks < 3 * 1024 ** 3
    assert cluster_conf(1, cores=8, checkpoint_dir="/x")["spark.sql.shuffle.partitions"] == "16"


def test_append_numbers_its_batches(spark, scratch):
    folder = os.path.join(scratch, "topic")
    assert [append(spark.range(n), folder) for n in (3, 4)] == [0, 1]
    assert read_topic_folder(spark, folder, spark.range(1).schema).count() == 7


def test_a_group_goes_on_from_its_own_commits(spark, scratch, data_dir):
    from keyspan.plans.log_jobs import resume_from_commits_job
    sf, run = os.path.join(data_dir, "sf0.001"), os.path.join(scratch, "run")
    assert resume_from_commits_job(spark, sf, run_dir=run).count() > 0
    assert resume_from_commits_job(spark, sf, run_dir=run).count() == 0


def test_commits_of_a_fast_clock_do_not_set_a_group_back(spark, scratch, data_dir):
    from keyspan.plans.log_jobs import resume_from_commits_job
    folder, run = f"{scratch}/in", f"{scratch}/run"
    for name in ("topic_records", "committed_offsets"):
        rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
        if name == "committed_offsets":
            rows = rows.withColumn("commit_time", F.col("commit_time") + F.expr("INTERVAL 100 YEARS"))
        rows.write.parquet(f"{folder}/{name}.parquet")
    assert resume_from_commits_job(spark, folder, run_dir=run).count() > 0
    assert resume_from_commits_job(spark, folder, run_dir=run).count() == 0


def test_stream_keeps_each_record_once_and_rejects_conflicts(spark, scratch):
    from keyspan.streaming.validated import ValidRecords
    first = [(0, 5, 1, "a"), (0, 6, 90_000_000, None), (1, 2, 2, "b")]
    later = [(0, 6, 90_000_000, None), (0, 4, 3, "late"), (0, 7, 4, "c"), (0, 7, 4, "c")]

    def batch(rows):
        return spark.createDataFrame(rows, "partition int, offset long, ms long, value string").select(
            F.lit("t").alias("topic"), "partition", "offset", F.timestamp_millis("ms").alias("timestamp"), "value")

    handler = ValidRecords(f"{scratch}/records", f"{scratch}/state")
    handler(batch(first), 0)
    handler(batch(later), 1)
    handler(batch(later), 1)
    stored = spark.read.parquet(f"{scratch}/records")
    assert sorted((r.partition, r.offset) for r in stored.collect()) == [(0, 4), (0, 5), (0, 6), (0, 7), (1, 2)]
    for wrong in ([(0, 6, 1, "other day and value")], [(2, 1, 1, "x"), (2, 1, 1, "y")]):
        with pytest.raises(EnvelopeError):
            handler(batch(wrong), 2)
    assert spark.read.parquet(f"{scratch}/records").count() == 5
