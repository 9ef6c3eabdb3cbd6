"""Figures about the shop's orders, read from its topics without the copies that resends leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyspan.plans.common import input_topic, join_side, markers
from keyspan.sources.transactions import read_committed

CHECKOUT = r"(?s)^checkout (o-[0-9]+) total ([0-9]+\.[0-9]{2}) ([A-Z]{3})( .*)?\z"
PAYMENT = r"^payment (p-[0-9]+) for (o-[0-9]+) ([a-z]+)\z"


def order_events(records: DataFrame) -> DataFrame:
    """``records`` whose value is an order event, with its ``event_id``, ``type``, ``currency`` and ``amount``.

    An order event is a JSON object with these fields, the first three text
    and the amount a number, which is rounded half up to two decimals.
    """
    parsed = records.withColumn("__ks_json", F.try_parse_json("value"))

    def kind(name):
        return F.schema_of_variant(F.try_variant_get("__ks_json", f"$.{name}", "variant"))

    text = ["event_id", "type", "currency"]
    is_event = kind("amount").rlike("^(BIGINT|DOUBLE|DECIMAL)")
    for name in text:
        is_event = is_event & (kind(name) == "STRING")
    fields = [F.try_variant_get("__ks_json", f"$.{name}", "string").alias(name) for name in text]
    return parsed.where(is_event).select(
        *records.columns, *fields, F.try_variant_get("__ks_json", "$.amount", "decimal(38,2)").alias("amount"))


def daily_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Number and sum of the order events per UTC day, type and currency.

    Only committed records count, and of the copies of an event only the
    earliest, so neither resends nor aborted transactions change the figures.
    """
    committed = read_committed(input_topic(spark, folder, distinct=False), markers(spark, folder))
    first = F.min(F.struct("timestamp", "partition", "offset", "type", "currency", "amount")).alias("first")
    events = order_events(committed).groupBy("event_id").agg(first).select("first.*")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_millis("timestamp") / 86_400_000).cast("int"))
    return (events.groupBy(day.alias("day"), "type", "currency")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("amount").cast("decimal(38,2)").alias("amount")))


def reconcile_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's checkout beside its payments, matched by order number.

    Shows unpaid orders, late payments and payments without a checkout,
    whatever account or time they carry. A payment counts as accepted unless
    it was declined. Payments are first reduced to one row each, so resends
    of one payment do not gather in its order's group.
    """
    value = F.col("value")
    checkouts = (join_side(spark, folder, "left_records", distinct=False).where(value.rlike(CHECKOUT))
                 .groupBy(F.regexp_extract(value, CHECKOUT, 1).alias("order_id"))
                 .agg(F.min(F.struct("timestamp", "partition", "offset", "value")).alias("first")))
    first = F.col("first.value")
    checkouts = checkouts.select(
        "order_id", F.regexp_extract(first, CHECKOUT, 2).try_cast("decimal(18,2)").alias("amount"),
        F.regexp_extract(first, CHECKOUT, 3).alias("currency"), F.col("first.timestamp").alias("checkout_time"))
    accepted = F.when(F.regexp_extract(value, PAYMENT, 3) != "declined", F.col("timestamp"))
    payments = (join_side(spark, folder, "right_records", distinct=False).where(value.rlike(PAYMENT))
                .groupBy(F.regexp_extract(value, PAYMENT, 2).alias("order_id"),
                         F.regexp_extract(value, PAYMENT, 1).alias("payment_id"))
                .agg(F.min(accepted).alias("accepted_time"))
                .groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"),
                                         F.count("accepted_time").alias("accepted"),
                                         F.min("accepted_time").alias("accepted_time")))
    return checkouts.join(payments, "order_id", "full").select(
        "order_id", "amount", "currency", "checkout_time", F.coalesce("payments", F.lit(0)).alias("payments"),
        F.coalesce("accepted", F.lit(0)).alias("accepted"), "accepted_time",
        (F.unix_millis("accepted_time") - F.unix_millis("checkout_time")).alias("delay_ms"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

DAILY_ORDER_TOTALS_SQL = """
WITH committed AS (
  SELECT * FROM topic_records r WHERE producer_id IS NULL OR 'COMMIT' = (
    SELECT arg_min(m.control, m."offset") FROM txn_markers m
    WHERE m.topic = r.topic AND m."partition" = r."partition" AND m.producer_id = r.producer_id
      AND m."offset" > r."offset")),
e AS (
  SELECT *, row_number() OVER (PARTITION BY json_extract_string(value, '$.event_id')
                               ORDER BY "timestamp", "partition", "offset") AS copy
  FROM committed
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT'
    AND json_type(value, '$.event_id') = 'VARCHAR' AND json_type(value, '$.type') = 'VARCHAR'
    AND json_type(value, '$.currency') = 'VARCHAR'
    AND json_type(value, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') END)
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, json_extract_string(value, '$.type') AS type,
       json_extract_string(value, '$.currency') AS currency, count(*) AS events,
       sum(CAST(json_extract_string(value, '$.amount') AS DECIMAL(38, 2))) AS amount
FROM e WHERE copy = 1 GROUP BY 1, 2, 3
"""

RECONCILED_ORDERS_SQL = r"""
WITH c AS (
  SELECT regexp_extract(value, '^checkout (o-\d+)', 1) AS order_id,
         regexp_extract(value, ' total (\S+)', 1) AS amount,
         regexp_extract(value, ' total \S+ ([A-Z]+)', 1) AS currency, "timestamp" AS t,
         row_number() OVER (PARTITION BY regexp_extract(value, '^checkout (o-\d+)', 1)
                            ORDER BY "timestamp", "partition", "offset") AS copy
  FROM left_records WHERE regexp_full_match(value, '(?s)checkout o-\d+ total \d+\.\d\d [A-Z]{3}( .*)?')),
p AS (
  SELECT regexp_extract(value, 'for (o-\d+)', 1) AS order_id, regexp_extract(value, '(p-\d+)', 1) AS payment_id,
         "timestamp" AS t, value NOT LIKE '% declined' AS ok
  FROM right_records WHERE regexp_full_match(value, 'payment p-\d+ for o-\d+ [a-z]+')),
g AS (
  SELECT order_id, count(DISTINCT payment_id) AS payments,
         count(DISTINCT payment_id) FILTER (WHERE ok) AS accepted, min(t) FILTER (WHERE ok) AS accepted_time
  FROM p GROUP BY 1)
SELECT coalesce(c.order_id, g.order_id), CAST(c.amount AS DECIMAL(18, 2)), c.currency, c.t,
       coalesce(g.payments, 0), coalesce(g.accepted, 0), g.accepted_time, epoch_ms(g.accepted_time) - epoch_ms(c.t)
FROM (SELECT * FROM c WHERE copy = 1) c FULL JOIN g ON g.order_id = c.order_id
"""
