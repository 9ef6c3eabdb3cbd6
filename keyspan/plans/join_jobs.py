"""The checkout/payment join jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyspan.functions.columns import join_values
from keyspan.operators.join import joined_records, partner_counts, unmatched, window_join
from keyspan.plans.common import DURATION_MS, JOIN_WINDOW_MS, RETENTION_MS, join_side
from keyspan.plans.topic_dedupe import project_dedupe
from keyspan.sources.records import PLAIN_RECORD_SCHEMA
from keyspan.sources.topics import new_run_dir, publish_once, read_topic_folder
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

JOINED_SCHEMA = StructType([
    StructField("key", StringType()), StructField("value", StringType()),
    StructField("timestamp", TimestampType()),
    StructField("left_partition", IntegerType()), StructField("left_offset", LongType()),
    StructField("right_partition", IntegerType()), StructField("right_offset", LongType()),
])


def _with_value(df: DataFrame) -> DataFrame:
    return df.where(F.col("value").isNotNull())


def checkout_payment_pairs(left: DataFrame, right: DataFrame, window_ms: int = JOIN_WINDOW_MS,
                           exact_repeats: bool = False,
                           joiner: Callable[[Column, Column], Column] = join_values) -> DataFrame:
    """Joined records of two record sets: equal non-null keys, non-null values, within the window.

    ``exact_repeats``: the inputs are dumps that may repeat a record as
    identical rows; each record then counts once.
    """
    return joined_records(window_join(_with_value(left), _with_value(right), "key", "timestamp", window_ms,
                                      exact_repeats=exact_repeats), joiner=joiner)


def window_join_job(spark: SparkSession, folder: str, window_ms: int = JOIN_WINDOW_MS,
                    output: str | None = None) -> DataFrame:
    """The join job: pairs written to the topic folder ``joined`` in ``output``; returns the committed rows.

    Without an ``output`` a new folder is used. Run again into one that has the pairs, the job returns those.
    """
    run = output or new_run_dir(spark, "window_join")
    publish_once(spark, f"{run}/joined", lambda: checkout_payment_pairs(
        join_side(spark, folder, "left_records", distinct=False),
        join_side(spark, folder, "right_records", distinct=False), window_ms, exact_repeats=True))
    return read_topic_folder(spark, f"{run}/joined", JOINED_SCHEMA)


def joined_counts_by_key(spark: SparkSession, folder: str, window_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Pairs per key and how many distinct records of each side took part."""
    left, right = (_with_value(join_side(spark, folder, name, distinct=False)).distinct()
                   for name in ("left_records", "right_records"))
    return partner_counts(left, right, window_ms=window_ms)


def join_unmatched_checkouts(spark: SparkSession, folder: str, window_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Checkouts with no payment of the same account within the window: orders never paid in time.

    Both sides as in the join job (distinct records, non-null values); a
    checkout with a null key has no partner and is listed.
    """
    left = _with_value(join_side(spark, folder, "left_records", distinct=False)).distinct()
    right = _with_value(join_side(spark, folder, "right_records", distinct=False))
    return unmatched(left, right, ["topic", "partition", "offset"], window_ms=window_ms).select(
        "partition", "offset", "timestamp", "key", "value")


def dedupe_then_join(spark: SparkSession, folder: str, duration_ms: int = DURATION_MS,
                     retention_ms: int = RETENTION_MS, window_ms: int = JOIN_WINDOW_MS,
                     output: str | None = None) -> DataFrame:
    """Dedupe each join input with the project's rule, persist both, then join them.

    The three topic folders are in ``output``, by default a new folder. A run that stopped goes on from what it
    has committed there.
    """
    scratch = new_run_dir(spark, "dedupe_then_join")
    run = output or scratch
    sides = {}
    for name in ("left_records", "right_records"):
        publish_once(spark, f"{run}/{name}-deduped", lambda name=name: project_dedupe(
            join_side(spark, folder, name, distinct=False), duration_ms, retention_ms, stage_dir=f"{scratch}/{name}-stage"))
        sides[name] = read_topic_folder(spark, f"{run}/{name}-deduped", PLAIN_RECORD_SCHEMA)
    publish_once(spark, f"{run}/joined",
                 lambda: checkout_payment_pairs(sides["left_records"], sides["right_records"], window_ms))
    return read_topic_folder(spark, f"{run}/joined", JOINED_SCHEMA)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

_PAIRS = """
SELECT l.key, 'left=' || l.value || ', right=' || r.value AS value,
       greatest(l."timestamp", r."timestamp") AS "timestamp",
       l."partition" AS left_partition, l."offset" AS left_offset,
       r."partition" AS right_partition, r."offset" AS right_offset
FROM (SELECT DISTINCT * FROM {left}) l JOIN (SELECT DISTINCT * FROM {right}) r ON l.key = r.key
WHERE l.value IS NOT NULL AND r.value IS NOT NULL
  AND abs(epoch_ms(l."timestamp") - epoch_ms(r."timestamp")) <= 300000
"""

WINDOW_JOIN_SQL = _PAIRS.format(left="left_records", right="right_records")

JOINED_COUNTS_SQL = f"""
WITH p AS ({WINDOW_JOIN_SQL})
SELECT key, count(*) AS pairs, count(DISTINCT (left_partition, left_offset)) AS left_records,
       count(DISTINCT (right_partition, right_offset)) AS right_records
FROM p GROUP BY 1
"""

_SIDE_DEDUPE = """
{name} AS (
  WITH r AS (SELECT DISTINCT * FROM {src}),
  s AS (SELECT r.*, epoch_ms(r."timestamp") AS t,
          max(CASE WHEN r.value IS NOT NULL THEN epoch_ms(r."timestamp") END) OVER (
            PARTITION BY r."partition" ORDER BY r."offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st FROM r)
  SELECT topic, "partition", "offset", "timestamp", key, value FROM s a
  WHERE a.value IS NULL OR NOT EXISTS (
    SELECT 1 FROM s b WHERE b."partition" = a."partition" AND b.value = a.value
      AND b."offset" < a."offset" AND b.t BETWEEN a.t - 150000 AND a.t + 150000
      AND (a.st IS NULL OR b.t >= a.st - 3600000)))
"""

UNMATCHED_CHECKOUTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM left_records WHERE value IS NOT NULL),
r AS (SELECT * FROM right_records WHERE value IS NOT NULL)
SELECT l."partition", l."offset", l."timestamp", l.key, l.value FROM l
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.key = l.key
                  AND abs(epoch_ms(l."timestamp") - epoch_ms(r."timestamp")) <= 300000)
"""

DEDUPED_JOIN_SQL = ("WITH " + _SIDE_DEDUPE.format(name="dl", src="left_records") + ", "
                    + _SIDE_DEDUPE.format(name="dr", src="right_records")
                    + _PAIRS.format(left="dl", right="dr"))
