"""What accounts do across the shop's topics: visits, and what went before a payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyspan.functions.columns import floor_div, payload_event_id, text_field
from keyspan.operators.running import prior_max
from keyspan.plans.common import input_topic, join_side

SESSION_GAP_MS = 1_800_000   # a pause longer than this ends a visit
LOOKUP_CELL_MS = 600_000     # an account's records are looked through in stretches of this length


def sessions(actions: DataFrame, who: str, when: str, gap_ms: int, **counted: Column) -> DataFrame:
    """Runs of one party's actions with pauses of at most ``gap_ms``: start, end and the number of ``counted`` ones.

    Actions in one stretch of ``gap_ms`` always share a run, so each stretch is
    first reduced to one row. A window over a party then holds at most one row
    for each stretch of time, however busy the party is.
    """
    cell = floor_div(F.unix_millis(when), gap_ms)
    stretches = actions.groupBy(who, cell.alias("__ks_cell")).agg(
        F.min(when).alias("session_start"), F.max(when).alias("session_end"),
        *[F.count_if(is_one).alias(name) for name, is_one in counted.items()])
    along = Window.partitionBy(who).orderBy("__ks_cell")
    pause = F.unix_millis("session_start") - F.unix_millis(F.lag("session_end").over(along))
    return (stretches.withColumn("__ks_new", F.coalesce(pause > gap_ms, F.lit(True)).cast("long"))
            .withColumn("__ks_run", F.sum("__ks_new").over(along))
            .groupBy(who, "__ks_run")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 *[F.sum(name).alias(name) for name in counted])
            .drop("__ks_run"))


def account_sessions(spark: SparkSession, folder: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Visits of each account with their order events, checkouts and payments.

    Copies of an action, whether repeated rows or resends, count once, at their earliest time.
    """
    def actions(records: DataFrame, kind: str, id: Column) -> DataFrame:
        digest = F.unhex(F.sha2(id, 256))   # values can be long
        return (records.where(F.col("key").isNotNull() & F.col("value").isNotNull())
                .select(F.lit(kind).alias("kind"), F.col("key").alias("account"), digest.alias("id"), "timestamp"))

    value, kind = F.col("value"), F.col("kind")
    every = (actions(input_topic(spark, folder, distinct=False), "event", F.coalesce(payload_event_id(value), value))
             .unionByName(actions(join_side(spark, folder, "left_records", distinct=False), "checkout", value))
             .unionByName(actions(join_side(spark, folder, "right_records", distinct=False), "payment", value)))
    once = every.groupBy("kind", "account", "id").agg(F.min("timestamp").alias("time"))
    return sessions(once, "account", "time", gap_ms, order_events=kind == "event", checkouts=kind == "checkout",
                    payments=kind == "payment")


def payments_with_last_event(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment beside the latest order event of its account at that moment.

    Of the copies of an event only the first counts. An account's records are
    split into stretches of time, and each stretch starts from the latest event
    of those before it, so a busy account does not fill one task.
    """
    payments = join_side(spark, folder, "right_records").where(F.col("value").isNotNull())
    parsed = input_topic(spark, folder, distinct=False).withColumn("__ks_json", F.try_parse_json("value"))
    named = parsed.select("timestamp", "partition", "offset", "key", text_field("__ks_json", "event_id").alias("event_id"),
                          text_field("__ks_json", "type").alias("type"))
    first = F.min(F.struct("timestamp", "partition", "offset", "key", "type")).alias("first")
    events = (named.where(F.col("event_id").isNotNull() & F.col("type").isNotNull()).groupBy("event_id").agg(first)
              .where(F.col("first.key").isNotNull())
              .select(F.col("first.key").alias("key"), F.col("first.timestamp").alias("timestamp"),
                      F.struct("first.timestamp", "first.partition", "first.offset", "first.type", "event_id").alias("event")))
    both = payments.unionByName(events, allowMissingColumns=True).withColumn(
        "cell", floor_div(F.unix_millis("timestamp"), LOOKUP_CELL_MS))
    # events stand before payments of the same time
    found = prior_max(both, ["key"], "cell", [F.col("timestamp"), F.col("event").isNull()], F.col("event"), "last")
    return found.where(F.col("event").isNull()).select(
        "partition", "offset", "timestamp", "key", "value", F.col("last.event_id").alias("event_id"),
        F.col("last.type").alias("event_type"), F.col("last.timestamp").alias("event_time"),
        (F.unix_millis("timestamp") - F.unix_millis("last.timestamp")).alias("age_ms"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

ACCOUNT_SESSIONS_SQL = """
WITH actions AS (
  SELECT 'event' AS kind, key, "timestamp" AS t,
         CASE WHEN json_valid(value) AND json_type(value, '$.event_id') = 'VARCHAR'
              THEN json_extract_string(value, '$.event_id') ELSE value END AS id
  FROM topic_records WHERE key IS NOT NULL AND value IS NOT NULL
  UNION ALL SELECT 'checkout', key, "timestamp", value FROM left_records WHERE key IS NOT NULL AND value IS NOT NULL
  UNION ALL SELECT 'payment', key, "timestamp", value FROM right_records WHERE key IS NOT NULL AND value IS NOT NULL),
once AS (SELECT kind, key, id, min(t) AS t FROM actions GROUP BY ALL),
begun AS (SELECT *, coalesce(epoch_ms(t) - epoch_ms(lag(t) OVER (PARTITION BY key ORDER BY t)) > 1800000, true) AS new
          FROM once),
runs AS (SELECT *, sum(CAST(new AS INT)) OVER (PARTITION BY key ORDER BY t RANGE UNBOUNDED PRECEDING) AS run FROM begun)
SELECT key, min(t), max(t), count(*) FILTER (WHERE kind = 'event'), count(*) FILTER (WHERE kind = 'checkout'),
       count(*) FILTER (WHERE kind = 'payment')
FROM runs GROUP BY key, run
"""

PAYMENTS_WITH_LAST_EVENT_SQL = """
WITH copies AS (
  SELECT *, json_extract_string(value, '$.event_id') AS event_id, json_extract_string(value, '$.type') AS type
  FROM topic_records WHERE CASE WHEN json_valid(value) THEN
    json_type(value, '$.event_id') = 'VARCHAR' AND json_type(value, '$.type') = 'VARCHAR' END),
events AS (SELECT * FROM copies QUALIFY row_number() OVER (
             PARTITION BY event_id ORDER BY "timestamp", "partition", "offset") = 1),
payments AS (SELECT DISTINCT * FROM right_records WHERE value IS NOT NULL)
SELECT p."partition", p."offset", p."timestamp", p.key, p.value, e.event_id, e.type, e."timestamp",
       epoch_ms(p."timestamp") - epoch_ms(e."timestamp")
FROM payments p LEFT JOIN events e ON e.key = p.key AND e."timestamp" <= p."timestamp"
QUALIFY row_number() OVER (PARTITION BY p.topic, p."partition", p."offset"
                           ORDER BY e."timestamp" DESC NULLS LAST, e."partition" DESC, e."offset" DESC) = 1
"""
