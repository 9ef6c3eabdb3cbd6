"""The dedupe job as a consumer group that stops and goes on.

Successive runs over a growing topic write together what one run over all of
it would. A run's state folder holds three topic folders, one batch a run:

* ``plan``: the offsets the run covers and the output batch it writes. It is
  committed first, so a retried run covers the same records and finds what it
  has already written.
* ``sightings``: the id and time of every record consumed, kept or dropped.
* ``commits``: the group's next offsets, which end the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from keyspan.operators.dedupe import dedupe
from keyspan.plans.common import DURATION_MS, RETENTION_MS, input_topic, table
from keyspan.sources.offsets import latest_commits
from keyspan.sources.topics import batch_dir, new_run_dir, next_batch, publish_atomic, read_topic_folder

PLAN_SCHEMA = StructType([StructField("topic", StringType()), StructField("partition", IntegerType()),
                          StructField("first", LongType()), StructField("end", LongType()),
                          StructField("output_batch", LongType())])
SIGHTING_SCHEMA = StructType([StructField("partition", IntegerType()), StructField("id", StringType()),
                              StructField("t", LongType())])


def _sightings(records: DataFrame) -> DataFrame:
    return (records.where(F.col("value").isNotNull())
            .select("partition", F.col("value").alias("id"), F.unix_millis("timestamp").alias("t")).distinct())


def continue_dedupe(records: DataFrame, commits: DataFrame, group: str, topic: str, output: str,
                    state: str) -> DataFrame:
    """Dedupe what ``group`` has not consumed of ``topic``, append it to ``output`` and return it.

    ``commits`` are the group's commits from before this state folder existed.
    The first run on a state folder restores the sightings of the records
    below them from the topic itself; later runs read only new records. One
    run of a group writes to ``output`` at a time.
    """
    spark = records.sparkSession
    records = records.where(F.col("topic") == topic)
    run = next_batch(spark, f"{state}/commits")
    own = read_topic_folder(spark, f"{state}/commits", commits.schema, with_batch_id=True)
    # commits of this state folder are newer than the given ones, whatever their clocks say
    given = latest_commits(commits.where((F.col("group_id") == group) & (F.col("topic") == topic)))
    position = (given.select("topic", "partition", F.struct(F.lit(-1).cast("long").alias("batch"),
                                                                "committed_offset").alias("at"))
                .unionByName(own.select("topic", "partition", F.struct("batch", "committed_offset").alias("at")))
                .groupBy("topic", "partition").agg(F.max("at")["committed_offset"].alias("position")))
    ends = records.groupBy("topic", "partition").agg(F.min("offset").alias("start"), (F.max("offset") + 1).alias("end"))
    first = F.coalesce("position", "start")
    publish_atomic(ends.join(position, ["topic", "partition"], "left").select(
        "topic", "partition", first.alias("first"), F.greatest(first, "end").alias("end"),
        F.lit(next_batch(spark, output)).cast("long").alias("output_batch")), f"{state}/plan", run)
    plan = spark.read.schema(PLAN_SCHEMA).parquet(batch_dir(f"{state}/plan", run))
    planned = plan.select("output_batch").first()
    if planned is None:
        return spark.createDataFrame([], records.schema)

    placed = records.join(plan.select("topic", "partition", "first", "end"), ["topic", "partition"])
    new = placed.where((F.col("offset") >= F.col("first")) & (F.col("offset") < F.col("end"))).select(*records.columns)
    if run == 0:
        publish_atomic(_sightings(placed.where(F.col("offset") < F.col("first"))), f"{state}/sightings", 0)
    earlier = (read_topic_folder(spark, f"{state}/sightings", SIGHTING_SCHEMA, with_batch_id=True)
               .where(F.col("batch") <= run).drop("batch"))
    kept = dedupe(new, "value", "timestamp", ["offset"], DURATION_MS, scope=["partition"], retention_ms=RETENTION_MS,
                  context=earlier, stage_dir=f"{new_run_dir(spark, 'continue_dedupe')}/stage", exact_repeats=True)
    publish_atomic(kept, output, planned["output_batch"])
    publish_atomic(_sightings(new), f"{state}/sightings", run + 1)
    done = {"group_id": F.lit(group), "committed_offset": F.col("end"), "commit_time": F.current_timestamp()}
    publish_atomic(plan.select(*[done.get(f.name, F.col(f.name) if f.name in ("topic", "partition") else F.lit(None))
                                 .cast(f.dataType).alias(f.name) for f in commits.schema]), f"{state}/commits", run)
    return spark.read.schema(records.schema).parquet(batch_dir(output, planned["output_batch"]))


def restart_dedupe(spark: SparkSession, folder: str, group: str = "order-dedupe", topic: str = "shop.orders.v1",
                   output: str | None = None, state: str | None = None) -> DataFrame:
    """Go on with the dedupe job from the group's last commits; repeats of records consumed before are dropped.

    Name ``output`` and ``state`` to let runs build on each other; by default both are new folders.
    """
    run = new_run_dir(spark, "restart_dedupe")
    return continue_dedupe(input_topic(spark, folder, distinct=False), table(spark, folder, "committed_offsets"),
                           group, topic, output or f"{run}/topic-output", state or f"{run}/state")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

RESTARTED_DEDUPE_SQL = """
WITH s AS (
  SELECT *, epoch_ms("timestamp") AS t,
         max(CASE WHEN value IS NOT NULL THEN epoch_ms("timestamp") END) OVER (
           PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
  FROM (SELECT DISTINCT * FROM topic_records WHERE topic = 'shop.orders.v1')),
p AS (
  SELECT "partition", arg_max(committed_offset, (commit_time, committed_offset)) AS position
  FROM committed_offsets WHERE group_id = 'order-dedupe' AND topic = 'shop.orders.v1' GROUP BY 1)
SELECT a.topic, a."partition", a."offset", a."timestamp", a.key, a.value, a.producer_id
FROM s a LEFT JOIN p ON p."partition" = a."partition"
WHERE a."offset" >= coalesce(p.position, a."offset") AND (a.value IS NULL OR NOT EXISTS (
  SELECT 1 FROM s b WHERE b."partition" = a."partition" AND b.value = a.value AND b."offset" < a."offset"
    AND b.t BETWEEN a.t - 150000 AND a.t + 150000 AND b.t >= a.st - 3600000))
"""
