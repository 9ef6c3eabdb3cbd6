"""The sightings ledger as a table that runs of the dedupe hand on to each other.

A state folder holds the tables ``ledger`` (laid out by day), ``newest`` (each
log partition's last sighting) and the output, which every run commits together
(:class:`keyspan.sources.versions.VersionedTables`). Its first version is the
ledger that an earlier run left as ``prior_sightings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyspan.functions.columns import epoch_ms, floor_div
from keyspan.operators.dedupe import dedupe
from keyspan.operators.ledger import merge_ledger
from keyspan.plans.common import DURATION_MS, RETENTION_MS, input_topic, table
from keyspan.sources.records import RECORD_SCHEMA
from keyspan.sources.topics import new_run_dir
from keyspan.sources.versions import DAY, VersionedTables

LEDGER = "partition int, id string, t timestamp, batch_id long"
NEWEST = "partition int, t timestamp, batch_id long"
DAY_MS = 86_400_000


def open_ledger(spark: SparkSession, folder: str, state: str) -> VersionedTables:
    """The state folder, begun from the earlier run's ledger if it is new."""
    tables = VersionedTables(spark, state)
    if tables.newest() < 0:
        prior = table(spark, folder, "prior_sightings").select("partition", "id", "t", "batch_id")
        once = prior.groupBy("partition", "id", "t").agg(F.min("batch_id").alias("batch_id"))
        tables.commit(0, replace={"ledger": _by_day(once), "newest": _newest(prior)})
    return tables


def _by_day(ledger: DataFrame) -> DataFrame:
    """Sightings without a time, which never count, lie on the first day."""
    return ledger.withColumn(DAY, F.coalesce(floor_div(epoch_ms("t"), DAY_MS), F.lit(0)))


def _newest(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("partition").agg(F.max("t").alias("t"), F.max("batch_id").alias("batch_id"))


def _sighted(records: DataFrame) -> DataFrame:
    """Each record's sighting; the merge into the ledger combines repeated ones."""
    return records.where(F.col("value").isNotNull()).select("partition", F.col("value").alias("id"), F.col("timestamp").alias("t"))


def _batch_number(newest: DataFrame) -> int:
    last = newest.agg(F.max("batch_id")).first()[0]
    return 0 if last is None else int(last) + 1


def live_sightings(tables: VersionedTables, version: int, retention_ms: int = RETENTION_MS) -> DataFrame:
    """``partition``, ``id`` and ``t`` in ms of the sightings that can still count; opens only their days."""
    since = F.floor((epoch_ms("t") - retention_ms) / DAY_MS)
    days = (tables.read("newest", NEWEST, version).where(F.col("t").isNotNull())
            .select(F.explode(F.sequence(since, F.floor(epoch_ms("t") / DAY_MS))).alias(DAY)).distinct())
    return (tables.read("ledger", LEDGER, version, days={r[DAY] for r in days.collect()})
            .select("partition", "id", epoch_ms("t").alias("t")).distinct())


def with_sightings(tables: VersionedTables, version: int, new: DataFrame, batch_id: int | None) -> dict[str, DataFrame]:
    """The ledger's days and newest sightings as they are once ``new`` (``partition``, ``id``, ``t``) is in ``version``."""
    newest = tables.read("newest", NEWEST, version)
    number = _batch_number(newest) if batch_id is None else batch_id
    days = {r[DAY] for r in _by_day(new).select(DAY).distinct().collect()}
    merged = merge_ledger(tables.read("ledger", LEDGER, version, days=days), new, number)
    added = new.withColumn("batch_id", F.lit(number).cast("long"))
    return {"ledger": _by_day(merged), "newest": _newest(newest.unionByName(_newest(added)))}


def dedupe_incremental(spark: SparkSession, folder: str, duration_ms: int = DURATION_MS,
                       retention_ms: int = RETENTION_MS, state: str | None = None, run: int | None = None) -> DataFrame:
    """Dedupe the topic's records against themselves and the ledger, and add their sightings to it.

    Runs that share a ``state`` folder see each other's sightings. Name a ``run`` (1, 2, ...) to
    make it repeatable: a run that is retried reads the ledger as it was before
    it, and one that has been committed returns the same rows again. By
    default each call is a further run, and ``state`` a new folder.
    """
    scratch = new_run_dir(spark, "dedupe_incremental")
    tables = open_ledger(spark, folder, state or f"{scratch}/state")
    run = tables.newest() + 1 if run is None else run
    if not tables.has(run):
        records = input_topic(spark, folder, distinct=False)
        kept = dedupe(records, "value", "timestamp", ["offset"], duration_ms, scope=["partition"],
                      retention_ms=retention_ms, context=live_sightings(tables, run - 1, retention_ms),
                      stage_dir=f"{scratch}/stage", exact_repeats=True)
        new = _sighted(records)
        tables.commit(run, add={"topic-output": kept}, replace=with_sightings(tables, run - 1, new, None))
    return tables.read("topic-output", RECORD_SCHEMA, run, added=True)


def merge_sightings_ledger(spark: SparkSession, folder: str, batch_id: int | None = None,
                           state: str | None = None) -> DataFrame:
    """Put the topic's sightings into the ledger in place and return all of it.

    Each sighting keeps its first batch id. Days without new sightings stay as
    they are; readers see the ledger before or after the merge.
    """
    tables = open_ledger(spark, folder, state or f"{new_run_dir(spark, 'merge_sightings_ledger')}/state")
    new = _sighted(input_topic(spark, folder, distinct=False))
    while True:
        version = tables.newest() + 1
        if tables.commit(version, replace=with_sightings(tables, version - 1, new, batch_id)):
            return tables.read("ledger", LEDGER, version)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

INCREMENTAL_DEDUPE_SQL = """
WITH r AS (SELECT DISTINCT * FROM topic_records),
l AS (SELECT DISTINCT "partition", id, epoch_ms(t) AS t FROM prior_sightings),
lm AS (SELECT "partition", max(t) AS lt FROM l GROUP BY 1),
s AS (
  SELECT r.*, epoch_ms(r."timestamp") AS t,
         greatest(lm.lt, max(CASE WHEN r.value IS NOT NULL THEN epoch_ms(r."timestamp") END) OVER (
           PARTITION BY r."partition" ORDER BY r."offset"
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS st
  FROM r LEFT JOIN lm ON lm."partition" = r."partition")
SELECT topic, "partition", "offset", "timestamp", key, value, producer_id FROM s a
WHERE a.value IS NULL OR NOT (
  EXISTS (SELECT 1 FROM s b WHERE b."partition" = a."partition" AND b.value = a.value
          AND b."offset" < a."offset" AND b.t BETWEEN a.t - 150000 AND a.t + 150000
          AND (a.st IS NULL OR b.t >= a.st - 3600000))
  OR EXISTS (SELECT 1 FROM l b WHERE b."partition" = a."partition" AND b.id = a.value
          AND b.t BETWEEN a.t - 150000 AND a.t + 150000
          AND (a.st IS NULL OR b.t >= a.st - 3600000)))
"""

MERGED_LEDGER_SQL = """
WITH b AS (SELECT max(batch_id) + 1 AS b FROM prior_sightings),
n AS (SELECT DISTINCT "partition", value AS id, "timestamp" AS t FROM topic_records WHERE value IS NOT NULL)
SELECT "partition", id, t, min(batch_id) AS batch_id FROM (
  SELECT "partition", id, t, batch_id FROM prior_sightings
  UNION ALL SELECT n."partition", n.id, n.t, b.b FROM n, b) u
GROUP BY 1, 2, 3
"""
