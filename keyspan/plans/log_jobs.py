"""Jobs on the logs themselves: reading, inspecting, re-keying, counting,
transactions, consumer offsets and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyspan.operators.rekey import assign_partition, count_by_key, select_key, with_share
from keyspan.plans.common import REKEY_PARTITIONS, input_topic, join_side, markers, table
from keyspan.plans.topic_dedupe import project_dedupe
from keyspan.sources.offsets import consumer_lag, next_commits, offset_gaps, replayed_stretches, resume_from_commits
from keyspan.sources.records import RECORD_SCHEMA, table_path, validated_records
from keyspan.sources.topics import (PublishAborted, batch_dir, new_run_dir, next_batch, publish_atomic,
                                    publish_once, read_topic_folder, write_idempotent)
from keyspan.sources.transactions import read_committed, transaction_outcomes
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

REKEYED_SCHEMA = StructType([
    StructField("key", StringType()), StructField("value", StringType()),
    StructField("timestamp", TimestampType()),
    StructField("source_partition", IntegerType()), StructField("source_offset", LongType()),
])


def read_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """The input topic, validated: exact envelope schema and one row per log position."""
    return validated_records(spark.read.parquet(table_path(folder, "topic_records")), RECORD_SCHEMA)


def inspect_records(spark: SparkSession, folder: str) -> DataFrame:
    """Partition, offset, key and value of every record, as a logging consumer prints them."""
    records = input_topic(spark, folder, distinct=False)
    return records.select("topic", "partition", "offset", "key", "value").distinct().drop("topic")


def rekeyed(records: DataFrame) -> DataFrame:
    """Records re-keyed by their value, with their source position."""
    return select_key(records, "value").select(
        "key", "value", "timestamp", F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"))


def rekey_topic(spark: SparkSession, folder: str, partitions: int = REKEY_PARTITIONS,
                output: str | None = None) -> DataFrame:
    """Re-key by value through an intermediate topic partitioned by the new key.

    The intermediate folder is laid out by log partition. Records of one key
    share a log partition, but adaptive execution splits a large partition
    over several writing tasks by its size, so neither a hot key nor the number
    of log partitions limits the write. Both topics are in ``output``, by
    default a new folder; a run that stopped goes on from what is there.
    """
    run = output or new_run_dir(spark, "rekey_topic")
    publish_once(spark, f"{run}/rekeyed-topic", lambda: assign_partition(
        rekeyed(input_topic(spark, folder)), partitions).hint("rebalance", F.col("partition")), ["partition"])
    publish_once(spark, f"{run}/topic-output",
                 lambda: spark.read.parquet(f"{run}/rekeyed-topic").select(*REKEYED_SCHEMA.fieldNames()))
    return read_topic_folder(spark, f"{run}/topic-output", REKEYED_SCHEMA)


def count_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records per value after re-keying by value; null values skipped.

    Repeats are removed on the narrow (value, position) projection, so the
    wide rows are never shuffled whole and a hot value is still counted with
    map-side partial counts.
    """
    narrow = input_topic(spark, folder, distinct=False).select("value", "topic", "partition", "offset").distinct()
    return count_by_key(narrow, "value")


def count_by_original_key(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records per original key with its share of all keyed records."""
    narrow = input_topic(spark, folder, distinct=False).select("key", "topic", "partition", "offset").distinct()
    return with_share(count_by_key(narrow, "key")).select("key", "records", "share")


def read_committed_records(spark: SparkSession, folder: str) -> DataFrame:
    """What a read-committed consumer sees of the input topic."""
    return read_committed(input_topic(spark, folder, distinct=False), markers(spark, folder), exact_repeats=True)


def transaction_outcomes_job(spark: SparkSession, folder: str) -> DataFrame:
    return transaction_outcomes(input_topic(spark, folder, distinct=False), markers(spark, folder),
                                exact_repeats=True)


def dedupe_committed(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Drop aborted and open transactions, then apply the project's dedupe.

    The visible records are written once, as the dedupe reads them more than once. They and the topic
    ``topic-output`` are in ``output``, by default a new folder; a run that stopped goes on from what is there.
    """
    scratch = new_run_dir(spark, "dedupe_committed")
    run = output or scratch
    publish_once(spark, f"{run}/visible", lambda: read_committed(
        input_topic(spark, folder, distinct=False), markers(spark, folder), exact_repeats=True))
    visible = read_topic_folder(spark, f"{run}/visible", RECORD_SCHEMA)
    publish_once(spark, f"{run}/topic-output",
                 lambda: project_dedupe(visible, stage_dir=f"{scratch}/stage", exact_repeats=False))
    return read_topic_folder(spark, f"{run}/topic-output", RECORD_SCHEMA)


def resume_from_commits_job(spark: SparkSession, folder: str, group: str = "order-dedupe",
                            topic: str = "shop.orders.v1", run_dir: str | None = None) -> DataFrame:
    """Read each partition from the group's latest commit, then commit the new positions.

    Runs that share a ``run_dir`` go on from each other's commits, so each
    returns only what is new. A run that stopped before its commit is finished
    by the next one, with the records it had already written.
    """
    run = run_dir or new_run_dir(spark, "resume_from_commits")
    number = next_batch(spark, f"{run}/commits")
    given = table(spark, folder, "committed_offsets").dropDuplicates()
    # The group's own commits only go forward. They replace the given ones, whatever the clocks say.
    who = ["group_id", "topic", "partition"]
    own = (read_topic_folder(spark, f"{run}/commits", given.schema).groupBy(*who)
           .agg(F.max_by(F.struct(*given.columns), "committed_offset").alias("last")).select("last.*"))
    commits = given.join(own, who, "left_anti").unionByName(own)
    # the position filter runs before repeats are removed, on fewer rows
    resumed = resume_from_commits(input_topic(spark, folder, distinct=False), commits, group, topic).distinct()
    publish_atomic(resumed, f"{run}/consumed", number)
    consumed = spark.read.schema(RECORD_SCHEMA).parquet(batch_dir(f"{run}/consumed", number))
    publish_atomic(next_commits(consumed, group), f"{run}/commits", number)
    return consumed


def consumer_lag_job(spark: SparkSession, folder: str) -> DataFrame:
    logs = [input_topic(spark, folder, distinct=False), markers(spark, folder),
            join_side(spark, folder, "left_records", distinct=False),
            join_side(spark, folder, "right_records", distinct=False)]
    return consumer_lag(table(spark, folder, "committed_offsets"), *logs)


def replayed_stretches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where consumer groups moved back in a log, with the number of records that they read again."""
    return replayed_stretches(table(spark, folder, "committed_offsets"), input_topic(spark, folder, distinct=False),
                              join_side(spark, folder, "left_records", distinct=False),
                              join_side(spark, folder, "right_records", distinct=False))


def offset_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing stretches of the input topic's logs; marker offsets count as present."""
    records = input_topic(spark, folder, distinct=False).select("topic", "partition", "offset")
    logs = records.select("topic", "partition").distinct()
    marks = markers(spark, folder).select("topic", "partition", "offset").join(
        logs, on=["topic", "partition"], how="left_semi")
    return offset_gaps(records.unionByName(marks))


def compact_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The newest record of each key, as log compaction leaves the input topic.

    A key whose newest record has a null value is deleted, and records without
    a key are left out. Each map task reduces its own records to one per key
    first, so a busy key costs no more than any other.
    """
    records = input_topic(spark, folder, distinct=False).where(F.col("key").isNotNull())
    newest = F.max(F.struct("offset", "timestamp", "value", "producer_id")).alias("newest")
    return (records.groupBy("topic", "partition", "key").agg(newest).select("topic", "partition", "key", "newest.*")
            .where(F.col("value").isNotNull()).select(*RECORD_SCHEMA.fieldNames()))


def publish_atomic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the topic's records as one batch; a second, aborted batch leaves no trace."""
    records = input_topic(spark, folder)
    run = new_run_dir(spark, "publish_atomic")
    publish_atomic(records, f"{run}/topic-output", batch_id=0)
    try:
        publish_atomic(records, f"{run}/topic-output", batch_id=1, abort=True)
    except PublishAborted:
        pass
    return read_topic_folder(spark, f"{run}/topic-output", RECORD_SCHEMA)


def write_idempotent_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the same batch twice under one batch id; the folder holds one copy."""
    records = input_topic(spark, folder)
    run = new_run_dir(spark, "write_idempotent")
    write_idempotent(records, f"{run}/topic-output", batch_id=0)
    write_idempotent(records, f"{run}/topic-output", batch_id=0)
    return read_topic_folder(spark, f"{run}/topic-output", RECORD_SCHEMA)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

DISTINCT_RECORDS_SQL = "SELECT DISTINCT * FROM topic_records"

INSPECT_SQL = 'SELECT DISTINCT "partition", "offset", key, value FROM topic_records'

COMPACTED_SQL = """
SELECT topic, "partition", "offset", "timestamp", key, value, producer_id FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS age
  FROM topic_records WHERE key IS NOT NULL)
WHERE age = 1 AND value IS NOT NULL
"""

REKEYED_SQL = """
SELECT DISTINCT value AS key, value, "timestamp", "partition" AS source_partition, "offset" AS source_offset
FROM topic_records
"""

COUNT_BY_VALUE_SQL = """
SELECT value AS key, count(*) AS records FROM (SELECT DISTINCT * FROM topic_records)
WHERE value IS NOT NULL GROUP BY 1
"""

COUNT_BY_KEY_SQL = """
WITH c AS (SELECT key, count(*) AS records FROM (SELECT DISTINCT * FROM topic_records)
           WHERE key IS NOT NULL GROUP BY 1)
SELECT key, records, records / sum(records) OVER () AS share FROM c
"""

# each record with the offset and control of its producer's next marker in its partition
_CLOSING_MARKER = """
WITH r AS (SELECT DISTINCT * FROM topic_records),
c AS (
  SELECT r.*, (SELECT min(m."offset") FROM txn_markers m
               WHERE m.topic = r.topic AND m."partition" = r."partition"
                 AND m.producer_id = r.producer_id AND m."offset" > r."offset") AS marker_offset
  FROM r),
v AS (
  SELECT c.*, m.control AS marker_control FROM c LEFT JOIN txn_markers m
    ON m.topic = c.topic AND m."partition" = c."partition" AND m."offset" = c.marker_offset)
"""

READ_COMMITTED_SQL = _CLOSING_MARKER + """
SELECT topic, "partition", "offset", "timestamp", key, value, producer_id FROM v
WHERE producer_id IS NULL OR marker_control = 'COMMIT'
"""

TRANSACTION_OUTCOMES_SQL = _CLOSING_MARKER + """,
g AS (SELECT topic, "partition", producer_id, marker_offset, count(*) AS records,
             min("offset") AS first_offset, max("offset") AS last_offset
      FROM v WHERE producer_id IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT m.topic, m."partition", m.producer_id, m."offset" AS marker_offset, m.control AS outcome,
       coalesce(g.records, 0) AS records, g.first_offset, g.last_offset
FROM txn_markers m LEFT JOIN g ON g.topic = m.topic AND g."partition" = m."partition"
  AND g.producer_id = m.producer_id AND g.marker_offset = m."offset"
UNION ALL
SELECT topic, "partition", producer_id, NULL, 'OPEN', records, first_offset, last_offset
FROM g WHERE marker_offset IS NULL
"""

_LATEST_COMMITS = """
WITH lc AS (
  SELECT group_id, topic, "partition", committed_offset, commit_time FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY commit_time DESC, committed_offset DESC) AS rn
    FROM committed_offsets) WHERE rn = 1)
"""

RESUME_FROM_COMMITS_SQL = _LATEST_COMMITS + """
SELECT DISTINCT r.* FROM topic_records r
LEFT JOIN lc ON lc.group_id = 'order-dedupe' AND lc.topic = r.topic AND lc."partition" = r."partition"
WHERE r.topic = 'shop.orders.v1' AND (lc.committed_offset IS NULL OR r."offset" >= lc.committed_offset)
"""

CONSUMER_LAG_SQL = _LATEST_COMMITS + """,
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM (
        SELECT topic, "partition", "offset" FROM topic_records
        UNION ALL SELECT topic, "partition", "offset" FROM txn_markers
        UNION ALL SELECT topic, "partition", "offset" FROM left_records
        UNION ALL SELECT topic, "partition", "offset" FROM right_records) GROUP BY 1, 2)
SELECT lc.group_id, lc.topic, lc."partition", lc.committed_offset, lc.commit_time AS last_commit_time,
       e.end_offset, e.end_offset - lc.committed_offset AS lag
FROM lc LEFT JOIN e ON e.topic = lc.topic AND e."partition" = lc."partition"
"""

OFFSET_GAPS_SQL = """
WITH logs AS (SELECT DISTINCT topic, "partition" FROM topic_records),
o AS (SELECT DISTINCT topic, "partition", "offset" FROM (
        SELECT topic, "partition", "offset" FROM topic_records
        UNION ALL SELECT m.topic, m."partition", m."offset" FROM txn_markers m
          JOIN logs l ON l.topic = m.topic AND l."partition" = m."partition")),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS first_missing, nxt - 1 AS last_missing, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""

COMMITTED_DEDUPE_SQL = """
WITH vis AS (""" + READ_COMMITTED_SQL + """),
s AS (
  SELECT r.*, epoch_ms(r."timestamp") AS t,
         max(CASE WHEN r.value IS NOT NULL THEN epoch_ms(r."timestamp") END) OVER (
           PARTITION BY r."partition" ORDER BY r."offset"
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
  FROM vis r)
SELECT topic, "partition", "offset", "timestamp", key, value, producer_id FROM s a
WHERE a.value IS NULL OR NOT EXISTS (
  SELECT 1 FROM s b WHERE b."partition" = a."partition" AND b.value = a.value AND b."offset" < a."offset"
    AND b.t BETWEEN a.t - 150000 AND a.t + 150000 AND (a.st IS NULL OR b.t >= a.st - 3600000))
"""

ARCHIVED_SQL = """
SELECT DISTINCT *, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day FROM topic_records
"""

REPLAYED_STRETCHES_SQL = """
WITH commits AS (SELECT DISTINCT group_id, topic, "partition", commit_time, committed_offset FROM committed_offsets),
moved AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                                ORDER BY commit_time, committed_offset) AS before FROM commits),
logs AS (SELECT topic, "partition", "offset" FROM topic_records
         UNION SELECT topic, "partition", "offset" FROM left_records
         UNION SELECT topic, "partition", "offset" FROM right_records)
SELECT group_id, topic, "partition", commit_time, committed_offset, before,
       (SELECT count(*) FROM logs l WHERE l.topic = m.topic AND l."partition" = m."partition"
          AND l."offset" >= m.committed_offset AND l."offset" < m.before)
FROM moved m WHERE committed_offset < before
"""
