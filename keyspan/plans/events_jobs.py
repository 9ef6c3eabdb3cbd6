"""The dedupe and the windowed join on the shared ``events`` table.

Time is ``ts`` (TIMESTAMP_NTZ, read as UTC) in milliseconds, truncated. Exact
repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyspan.functions.columns import epoch_ms
from keyspan.operators.dedupe import dedupe
from keyspan.operators.join import window_join
from keyspan.plans.common import DURATION_MS, JOIN_WINDOW_MS, RETENTION_MS, table
from keyspan.sources.topics import new_run_dir


def events(spark: SparkSession, folder: str, distinct: bool = True) -> DataFrame:
    df = table(spark, folder, "events")
    df = df.distinct() if distinct else df
    return df.withColumn("t", epoch_ms("ts", df.schema["ts"].dataType))


def out_of_order_seq() -> Column:
    """An arrival order that differs from time order."""
    e = F.col("event_id")
    return (e + (e * 7) % 11) * 1_000_000 + e


def delayed_seq() -> Column:
    """An arrival order where every tenth event arrives 400 events late."""
    e = F.col("event_id")
    return F.when(e % 10 == 0, e + 400).otherwise(e) * 1_000_000 + e


def _dedupe(df: DataFrame, id_col: Column, seq: Column, **kw) -> DataFrame:
    df = df.withColumn("seq", seq).withColumn("id", id_col)
    return dedupe(df, "id", "ts", ["seq"], DURATION_MS, exact_repeats=True, **kw)


def dedupe_events_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Dedupe by event type in event id order, five-minute rule, global, no retention."""
    return _dedupe(events(spark, folder, distinct=False), F.col("event_type"), F.col("event_id")).select("seq", "id", "t")


def dedupe_events_null_ids(spark: SparkSession, folder: str) -> DataFrame:
    """As by type, but error events carry no id: they always pass and leave no sighting."""
    ident = F.when(F.col("event_type") != F.lit("error"), F.col("event_type"))
    return _dedupe(events(spark, folder, distinct=False), ident, F.col("event_id")).select("seq", "id", "t")


def dedupe_events_out_of_order(spark: SparkSession, folder: str) -> DataFrame:
    """As by type, with an arrival order unlike time order: the first arrival wins."""
    return _dedupe(events(spark, folder, distinct=False), F.col("event_type"), out_of_order_seq()).select(
        "event_id", "seq", "id", "t")


def dedupe_events_scoped_delayed(spark: SparkSession, folder: str,
                                 retention_ms: int | None = RETENTION_MS) -> DataFrame:
    """Per scope ``user_id % 12``, delayed arrivals, 60-minute retention behind stream time."""
    df = events(spark, folder, distinct=False).withColumn("scope", F.col("user_id") % 12)
    stage = f"{new_run_dir(spark, 'dedupe_events_scoped_delayed')}/stage" if retention_ms is not None else None
    kept = _dedupe(df, F.col("event_type"), delayed_seq(), scope=["scope"], retention_ms=retention_ms,
                   chunk_span=1 << 40, stage_dir=stage)
    return kept.select("event_id", "seq", "scope", "id", "t")


def join_events_view_click(spark: SparkSession, folder: str) -> DataFrame:
    """View events paired with click events of the same user within five minutes."""
    ev = events(spark, folder)
    views = ev.where(F.col("event_type") == F.lit("view"))
    clicks = ev.where(F.col("event_type") == F.lit("click"))
    pairs = window_join(views, clicks, key="user_id", ts="ts", window_ms=JOIN_WINDOW_MS)
    return pairs.select(F.col("l")["user_id"].alias("user_id"),
                        F.col("l")["event_id"].alias("view_event_id"),
                        F.col("r")["event_id"].alias("click_event_id"),
                        F.col("l_t").alias("view_t"), F.col("r_t").alias("click_t"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

_EVENTS_RULE = """
WITH e AS (SELECT DISTINCT * FROM events),
r AS (SELECT event_id, {seq} AS seq, {id} AS id, (epoch_us(ts) // 1000) AS t, {scope} AS scope FROM e),
s AS (SELECT r.*, max(CASE WHEN id IS NOT NULL THEN t END) OVER (PARTITION BY scope ORDER BY seq
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st FROM r)
SELECT {cols} FROM s a
WHERE a.id IS NULL OR NOT EXISTS (
  SELECT 1 FROM s b WHERE b.id = a.id AND b.scope IS NOT DISTINCT FROM a.scope AND b.seq < a.seq
    AND b.t BETWEEN a.t - 150000 AND a.t + 150000 {retention})
"""

EVENTS_BY_TYPE_SQL = _EVENTS_RULE.format(seq="event_id", id="event_type", scope="0",
                                         cols="seq, id, t", retention="")
EVENTS_NULL_IDS_SQL = _EVENTS_RULE.format(
    seq="event_id", id="CASE WHEN event_type <> 'error' THEN event_type END", scope="0",
    cols="seq, id, t", retention="")
EVENTS_OUT_OF_ORDER_SQL = _EVENTS_RULE.format(
    seq="(event_id + (event_id * 7) % 11) * 1000000 + event_id", id="event_type", scope="0",
    cols="event_id, seq, id, t", retention="")
EVENTS_SCOPED_DELAYED_SQL = _EVENTS_RULE.format(
    seq="(CASE WHEN event_id % 10 = 0 THEN event_id + 400 ELSE event_id END) * 1000000 + event_id",
    id="event_type", scope="user_id % 12", cols="event_id, seq, scope, id, t",
    retention="AND (a.st IS NULL OR b.t >= a.st - 3600000)")

VIEW_CLICK_PAIRS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events)
SELECT v.user_id, v.event_id AS view_event_id, c.event_id AS click_event_id,
       epoch_us(v.ts) // 1000 AS view_t, epoch_us(c.ts) // 1000 AS click_t
FROM e v JOIN e c ON v.user_id = c.user_id
WHERE v.event_type = 'view' AND c.event_type = 'click'
  AND abs(epoch_us(v.ts) // 1000 - epoch_us(c.ts) // 1000) <= 300000
"""
