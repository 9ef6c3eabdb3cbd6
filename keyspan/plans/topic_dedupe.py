"""Dedupe jobs over the input topic.

The project's rule: the id is the record value (exact text; the empty string
is an id, null passes), time is the record timestamp in ms, arrival order is
the offset within a partition, records of different partitions never affect
each other, the window is 150,000 ms either side (inclusive) and sightings
are forgotten 60 minutes behind the partition's stream time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyspan.functions.columns import epoch_ms, payload_event_id, utc_hour
from keyspan.operators.dedupe import dedupe, flag_duplicates, stream_time, window_bounds
from keyspan.operators.ledger import prune_ledger, sightings
from keyspan.operators.nearest import nearest_sightings
from keyspan.plans.common import DURATION_MS, RETENTION_MS, input_topic, table
from keyspan.sources.records import RECORD_SCHEMA
from keyspan.sources.topics import new_run_dir, publish_atomic, publish_once, read_topic_folder
from keyspan.sources.versions import VersionedTables
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

LEDGER_SCHEMA = StructType([StructField("partition", IntegerType()), StructField("id", StringType()),
                            StructField("t", TimestampType())])
#: Hours with fewer estimated ids are counted exactly.
EXACT_BELOW = 1000
COLUMNS = RECORD_SCHEMA.fieldNames()


def project_flags(records: DataFrame, duration_ms: int = DURATION_MS,
                  retention_ms: int | None = RETENTION_MS, out: str = "is_duplicate",
                  stage_dir: str | None = None) -> DataFrame:
    """The project's verdict for each distinct record of a topic (exact repeats count once).

    ``stage_dir`` (a folder under the run's folder) lets the retention stage be
    written once instead of recomputed; see :func:`flag_duplicates`.
    """
    return flag_duplicates(records, "value", "timestamp", ["offset"], duration_ms,
                           scope=["partition"], retention_ms=retention_ms, out=out, stage_dir=stage_dir,
                           exact_repeats=True)


def project_dedupe(records: DataFrame, duration_ms: int = DURATION_MS,
                   retention_ms: int | None = RETENTION_MS, stage_dir: str | None = None,
                   exact_repeats: bool = True) -> DataFrame:
    return dedupe(records, "value", "timestamp", ["offset"], duration_ms, scope=["partition"],
                  retention_ms=retention_ms, stage_dir=stage_dir, exact_repeats=exact_repeats)


def dedupe_topic(spark: SparkSession, folder: str, duration_ms: int = DURATION_MS,
                 retention_ms: int = RETENTION_MS, output: str | None = None) -> DataFrame:
    """The dedupe job: kept records go to the output topic and an intermediate topic,
    every sighting to the ledger. Returns the committed output.

    The three are the tables ``topic-output``, ``rekeyed-topic`` and ``sightings`` in
    ``output`` (:class:`keyspan.sources.versions.VersionedTables`), by default a new folder. They
    are committed together. Running the job again into an ``output`` that has
    them adds no copy.
    """
    window_bounds(duration_ms)
    run = new_run_dir(spark, "dedupe_topic")
    tables = VersionedTables(spark, output or f"{run}/output")
    if not tables.has(0):
        raw = input_topic(spark, folder, distinct=False)
        kept = project_dedupe(raw, duration_ms, retention_ms, stage_dir=f"{run}/stage")
        tables.commit(0, add={"topic-output": kept, "rekeyed-topic": "topic-output", "sightings": sightings(raw)})
    return tables.read("topic-output", RECORD_SCHEMA, version=0)


def flag_topic_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct record with the project's verdict as ``is_duplicate``."""
    run = new_run_dir(spark, "flag_duplicates")
    flags = project_flags(input_topic(spark, folder, distinct=False), stage_dir=f"{run}/stage")
    return flags.select(*COLUMNS, "is_duplicate")


def sightings_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of every non-null id sighting, written as a table."""
    ledger = sightings(input_topic(spark, folder, distinct=False))
    run = new_run_dir(spark, "sightings_ledger")
    publish_atomic(ledger, f"{run}/sightings")
    return spark.read.parquet(f"{run}/sightings").select("partition", "id", "t", "sightings")


GLOBAL_ORDER = ["timestamp", "partition", "offset"]


def dedupe_global(spark: SparkSession, folder: str, duration_ms: int = DURATION_MS,
                  output: str | None = None) -> DataFrame:
    """Dedupe across all partitions, arrival order (timestamp, partition, offset), no retention.

    The topic folder ``topic-output`` is in ``output``, by default a new folder, and written there once.
    """
    run = output or new_run_dir(spark, "dedupe_global")
    publish_once(spark, f"{run}/topic-output", lambda: dedupe(
        input_topic(spark, folder, distinct=False), "value", "timestamp", GLOBAL_ORDER, duration_ms, exact_repeats=True))
    return read_topic_folder(spark, f"{run}/topic-output", RECORD_SCHEMA)


def dedupe_by_event_id(spark: SparkSession, folder: str, duration_ms: int = DURATION_MS) -> DataFrame:
    """Dedupe order events by the ``event_id`` inside the JSON value, globally."""
    records = input_topic(spark, folder, distinct=False).withColumn("event_id", payload_event_id("value"))
    return dedupe(records, "event_id", "timestamp", GLOBAL_ORDER, duration_ms, exact_repeats=True)


def dedupe_by_key_value(spark: SparkSession, folder: str, duration_ms: int = DURATION_MS) -> DataFrame:
    """Dedupe on the (key, value) pair; null when the value is null; null keys equal each other."""
    pair = F.when(F.col("value").isNotNull(), F.struct("key", "value"))
    return dedupe(input_topic(spark, folder, distinct=False), pair, "timestamp", GLOBAL_ORDER, duration_ms,
                  exact_repeats=True)


def late_records(spark: SparkSession, folder: str, retention_ms: int = RETENTION_MS) -> DataFrame:
    """Records more than the retention behind their partition's stream time."""
    records = input_topic(spark, folder, distinct=False).where(F.col("value").isNotNull())
    timed = stream_time(records, "value", "timestamp", ["offset"], scope=["partition"], out="__st",
                        exact_repeats=True)
    late = timed.where(F.col("__st") - epoch_ms("timestamp") > F.lit(int(retention_ms)))
    return late.select("topic", "partition", "offset", "timestamp", "key", "value",
                       F.timestamp_millis("__st").alias("stream_time"),
                       (F.col("__st") - epoch_ms("timestamp")).alias("lateness_ms"))


def duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records, null ids, dropped and kept per partition and UTC hour."""
    flags = project_flags(input_topic(spark, folder, distinct=False),
                          stage_dir=f"{new_run_dir(spark, 'duplicate_summary')}/stage")
    hour = utc_hour("timestamp")
    return (flags.groupBy("partition", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("value").isNull()).alias("null_ids"),
                 F.count_if(F.col("is_duplicate")).alias("dropped"))
            .withColumn("kept", F.col("records") - F.col("dropped"))
            .select("partition", "hour", "records", "null_ids", "dropped", "kept"))


def top_duplicate_ids(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` ids with the most dropped copies (ties by id, code point order)."""
    flags = project_flags(input_topic(spark, folder, distinct=False),
                          stage_dir=f"{new_run_dir(spark, 'top_duplicate_ids')}/stage")
    per_id = (flags.where(F.col("value").isNotNull())
              .groupBy(F.col("value").alias("id"))
              .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("is_duplicate")).alias("dropped"))
              .where(F.col("dropped") >= 1))
    top = per_id.orderBy(F.col("dropped").desc(), F.col("id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("dropped").desc(), F.col("id").asc()))
    return top.select(rank.cast("int").alias("rank"), "id", "records", "dropped")


def compare_dedupe_durations(spark: SparkSession, folder: str,
                             minutes: tuple[int, ...] = (1, 2, 5, 10, 20, 30, 60)) -> DataFrame:
    """How many repeats the dedupe drops, and how many it lets through, at each duration.

    Every record's distance to its nearest earlier copies is measured once and
    then held against all durations.
    """
    records = input_topic(spark, folder, distinct=False)
    durations = [m * 60_000 for m in minutes]
    near = nearest_sightings(records, "value", "timestamp", "offset", ["partition"],
                             max(window_bounds(max(durations))), RETENTION_MS)
    dropped = []
    for d in durations:
        look_back, look_ahead = window_bounds(d)
        hit = (F.col("back_ms") <= look_back) | (F.col("ahead_ms") <= look_ahead)
        dropped.append(F.struct(F.lit(d).cast("long").alias("duration_ms"), F.count_if(hit).alias("dropped")))
    ids = (records.where(F.col("value").isNotNull()).select("partition", "offset", F.sha2("value", 256).alias("id"))
           .distinct().groupBy("partition", "id").agg((F.count(F.lit(1)) - 1).alias("repeats")))
    repeats = ids.select(F.coalesce(F.sum("repeats"), F.lit(0))).scalar()
    return (near.agg(F.array(*dropped).alias("row")).select(F.inline("row"))
            .withColumn("repeats_kept", repeats - F.col("dropped")))


def dedupe_delay_profile(spark: SparkSession, folder: str, duration_ms: int = DURATION_MS) -> DataFrame:
    """Per partition and UTC hour, how far dropped copies are from the sighting that suppresses them.

    The suppressing sighting is the nearest in time. Delays are whole
    milliseconds within the window, so a group's exact percentiles need no
    more memory than the window has values.
    """
    look_back, look_ahead = window_bounds(duration_ms)
    near = nearest_sightings(input_topic(spark, folder, distinct=False), "value", "timestamp", "offset",
                             ["partition"], max(look_back, look_ahead), RETENTION_MS)
    delay = F.least(F.when(F.col("back_ms") <= look_back, F.col("back_ms")),
                    F.when(F.col("ahead_ms") <= look_ahead, F.col("ahead_ms")))

    def share(p):
        return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY delay)").cast("long")

    return (near.withColumn("delay", delay).where(F.col("delay").isNotNull())
            .groupBy("partition", utc_hour(F.timestamp_millis("t")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("dropped"), share(0.5).alias("p50_ms"), share(0.95).alias("p95_ms"),
                 F.max("delay").alias("max_ms")))


def resends_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Per account key: distinct records, how many the dedupe drops, and the dropped share.

    Points at the clients whose producers resend; records without a key are
    left out. Counts run map-side combined, so the hot account costs no more
    than any other.
    """
    flags = project_flags(input_topic(spark, folder, distinct=False),
                          stage_dir=f"{new_run_dir(spark, 'resends_by_account')}/stage")
    return (flags.where(F.col("key").isNotNull()).groupBy("key")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("is_duplicate")).alias("dropped"))
            .withColumn("dropped_share", F.col("dropped") / F.col("records")))


def kept_count_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Values kept at least twice by the dedupe (repeats outside the window)."""
    kept = project_dedupe(input_topic(spark, folder, distinct=False),
                          stage_dir=f"{new_run_dir(spark, 'kept_count_by_value')}/stage")
    return (kept.where(F.col("value").isNotNull()).groupBy("value")
            .agg(F.count(F.lit(1)).alias("kept")).where(F.col("kept") >= 2))


def approx_distinct_ids(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ids per partition and UTC hour (HyperLogLog++, mergeable map-side).

    Hours with few ids, where being off by two is a lot, are counted exactly.
    """
    records = input_topic(spark, folder, distinct=False).select("partition", utc_hour("timestamp").alias("hour"), "value")
    estimates = records.groupBy("partition", "hour").agg(
        F.approx_count_distinct("value", rsd).cast("long").alias("estimate"))
    few = estimates.where(F.col("estimate") < EXACT_BELOW).select("partition", "hour")
    exact = (records.join(few, ["partition", "hour"], "left_semi").groupBy("partition", "hour")
             .agg(F.count_distinct("value").alias("exact")))
    return estimates.join(exact, ["partition", "hour"], "left").select(
        "partition", "hour", F.coalesce("exact", "estimate").alias("distinct_ids"))


def prune_sightings_ledger(spark: SparkSession, folder: str, retention_ms: int = RETENTION_MS) -> DataFrame:
    """The earlier run's ledger cut to the retention behind each partition's newest sighting."""
    return prune_ledger(table(spark, folder, "prior_sightings"), retention_ms).select(
        "partition", "id", "t", "batch_id")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names): the
# rules above written directly as correlated NOT EXISTS queries, for testing.

# Distinct records of {src} with t in ms and st = stream time before each record.
_PARTITION_RULE_INPUT = """
WITH r AS (SELECT DISTINCT * FROM {src}),
s AS (
  SELECT r.*, epoch_ms(r."timestamp") AS t,
         max(CASE WHEN r.value IS NOT NULL THEN epoch_ms(r."timestamp") END) OVER (
           PARTITION BY r."partition" ORDER BY r."offset"
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
  FROM r),
f AS (
  SELECT s.*, (s.value IS NOT NULL AND EXISTS (
    SELECT 1 FROM s b
    WHERE b."partition" = s."partition" AND b.value = s.value AND b."offset" < s."offset"
      AND b.t BETWEEN s.t - 150000 AND s.t + 150000
      AND (s.st IS NULL OR b.t >= s.st - 3600000))) AS is_duplicate
  FROM s)
"""

RECORD_COLUMNS_SQL = 'topic, "partition", "offset", "timestamp", key, value, producer_id'

PARTITION_DEDUPE_SQL = (_PARTITION_RULE_INPUT.format(src="topic_records")
                        + f"SELECT {RECORD_COLUMNS_SQL} FROM f WHERE NOT is_duplicate")

PARTITION_FLAGS_SQL = (_PARTITION_RULE_INPUT.format(src="topic_records")
                       + f"SELECT {RECORD_COLUMNS_SQL}, is_duplicate FROM f")

SIGHTINGS_SQL = """
SELECT "partition", value AS id, "timestamp" AS t, count(DISTINCT "offset") AS sightings
FROM topic_records WHERE value IS NOT NULL GROUP BY 1, 2, 3
"""

_GLOBAL_RULE = """
WITH r AS (SELECT DISTINCT *, {id} AS __id FROM topic_records),
s AS (SELECT r.*, epoch_ms(r."timestamp") AS t FROM r)
SELECT {cols} FROM s a
WHERE a.__id IS NULL OR NOT EXISTS (
  SELECT 1 FROM s b
  WHERE {same_id}
    AND (b."timestamp" < a."timestamp" OR (b."timestamp" = a."timestamp" AND (
         b."partition" < a."partition" OR (b."partition" = a."partition" AND b."offset" < a."offset"))))
    AND b.t BETWEEN a.t - 150000 AND a.t + 150000)
"""

GLOBAL_VALUE_DEDUPE_SQL = _GLOBAL_RULE.format(id="value", cols=RECORD_COLUMNS_SQL,
                                              same_id="b.__id = a.__id")

EVENT_ID_SQL = """CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
  AND json_type(value, '$.event_id') = 'VARCHAR' THEN json_extract_string(value, '$.event_id') END"""

EVENT_ID_DEDUPE_SQL = _GLOBAL_RULE.format(id=EVENT_ID_SQL, cols=RECORD_COLUMNS_SQL + ", __id AS event_id",
                                          same_id="b.__id = a.__id")

KEY_VALUE_DEDUPE_SQL = _GLOBAL_RULE.format(
    id="CASE WHEN value IS NOT NULL THEN 1 END", cols=RECORD_COLUMNS_SQL,
    same_id="b.value = a.value AND b.key IS NOT DISTINCT FROM a.key")

LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT * FROM topic_records WHERE value IS NOT NULL),
s AS (SELECT r.*, max(epoch_ms(r."timestamp")) OVER (PARTITION BY r."partition" ORDER BY r."offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st FROM r)
SELECT topic, "partition", "offset", "timestamp", key, value, make_timestamp(st * 1000) AS stream_time,
       st - epoch_ms("timestamp") AS lateness_ms
FROM s WHERE st IS NOT NULL AND st - epoch_ms("timestamp") > 3600000
"""

DUPLICATE_SUMMARY_SQL = (_PARTITION_RULE_INPUT.format(src="topic_records") + """
SELECT "partition", date_trunc('hour', "timestamp") AS hour, count(*) AS records,
       count(*) FILTER (WHERE value IS NULL) AS null_ids,
       count(*) FILTER (WHERE is_duplicate) AS dropped,
       count(*) FILTER (WHERE NOT is_duplicate) AS kept
FROM f GROUP BY 1, 2
""")

TOP_DUPLICATE_IDS_SQL = (_PARTITION_RULE_INPUT.format(src="topic_records") + """
SELECT CAST(row_number() OVER (ORDER BY dropped DESC, id) AS INTEGER) AS rank, id, records, dropped
FROM (SELECT value AS id, count(*) AS records, count(*) FILTER (WHERE is_duplicate) AS dropped
      FROM f WHERE value IS NOT NULL GROUP BY 1) g
WHERE dropped >= 1 ORDER BY dropped DESC, id LIMIT 100
""")

COMPARED_DURATIONS_SQL = (_PARTITION_RULE_INPUT.format(src="topic_records") + """,
d AS (SELECT unnest([1, 2, 5, 10, 20, 30, 60]) * 60000 AS duration_ms),
near AS (
  SELECT s."partition", s."offset", min(abs(b.t - s.t)) AS delay FROM s JOIN s b
    ON b."partition" = s."partition" AND b.value = s.value AND b."offset" < s."offset"
  WHERE b.t >= s.st - 3600000 GROUP BY 1, 2),
total AS (SELECT count(*) - count(DISTINCT ("partition", value)) AS repeats FROM r WHERE value IS NOT NULL)
SELECT duration_ms, count(delay) AS dropped, any_value(repeats) - count(delay) AS repeats_kept
FROM d CROSS JOIN total LEFT JOIN near ON delay <= duration_ms / 2 GROUP BY 1
""")

DELAY_PROFILE_SQL = (_PARTITION_RULE_INPUT.format(src="topic_records") + """,
near AS (
  SELECT s."partition", s."offset", date_trunc('hour', any_value(s."timestamp")) AS hour,
         min(abs(b.t - s.t)) AS delay FROM s JOIN s b
    ON b."partition" = s."partition" AND b.value = s.value AND b."offset" < s."offset"
  WHERE b.t >= s.st - 3600000 AND abs(b.t - s.t) <= 150000 GROUP BY 1, 2)
SELECT "partition", hour, count(*) AS dropped, quantile_disc(delay, 0.5), quantile_disc(delay, 0.95), max(delay)
FROM near GROUP BY 1, 2
""")

RESENDS_BY_ACCOUNT_SQL = (_PARTITION_RULE_INPUT.format(src="topic_records") + """
SELECT key, count(*) AS records, count(*) FILTER (WHERE is_duplicate) AS dropped,
       count(*) FILTER (WHERE is_duplicate) / count(*) AS dropped_share
FROM f WHERE key IS NOT NULL GROUP BY 1
""")

KEPT_COUNT_BY_VALUE_SQL = (_PARTITION_RULE_INPUT.format(src="topic_records") + """
SELECT value, count(*) AS kept FROM f WHERE NOT is_duplicate AND value IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
""")

PRUNED_LEDGER_SQL = """
WITH m AS (SELECT "partition", max(epoch_ms(t)) AS mt FROM prior_sightings GROUP BY 1)
SELECT p."partition", p.id, p.t, min(p.batch_id) AS batch_id
FROM prior_sightings p JOIN m ON m."partition" = p."partition"
WHERE epoch_ms(p.t) >= m.mt - 3600000 GROUP BY 1, 2, 3
"""
