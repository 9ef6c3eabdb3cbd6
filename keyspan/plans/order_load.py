"""Load the order events into a typed table, beside the records that can't be loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyspan.functions.columns import text_field
from keyspan.plans.common import input_topic, markers
from keyspan.sources.records import RECORD_SCHEMA
from keyspan.sources.topics import batch_dir, new_run_dir, publish_atomic, remove_own_dir
from keyspan.sources.transactions import read_committed
from keyspan.sources.versions import VersionedTables

EVENT_SCHEMA = ("event_id string, type string, account string, amount decimal(38,2), currency string, "
                "occurred_at timestamp, note string, timestamp timestamp, partition int, offset bigint, copies bigint")
QUARANTINE_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RECORD_SCHEMA) + ", reason string"

UTC_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"


def _amount(json: str) -> Column:
    """A number rounded half up to two decimals; null for anything else, or where it has too many digits."""
    kind = F.schema_of_variant(F.try_variant_get(json, "$.amount", "variant"))
    return F.when(kind.rlike("^(BIGINT|DOUBLE|DECIMAL)"), F.try_variant_get(json, "$.amount", "decimal(38,2)"))


def parsed_orders(records: DataFrame) -> DataFrame:
    """``records`` with the fields of an order event and ``reason``: why the record is none, else null."""
    json = F.col("__ks_json")
    needed = ["event_id", "type", "currency", "amount"]
    fields = (records.withColumn("__ks_json", F.try_parse_json("value"))
              .withColumns({**{n: text_field(json, n) for n in ["event_id", "type", "currency", "account", "note"]},
                            "amount": _amount("__ks_json"), "__ks_at": text_field(json, "occurred_at")}))
    missing = F.concat_ws(", ", *[F.when(F.col(n).isNull(), F.lit(n)) for n in needed])
    reason = (F.when(F.col("value").isNull(), "no value")
              .when(json.isNull(), "not JSON")
              .when(~F.schema_of_variant(json).startswith("OBJECT"), "not a JSON object")
              .when(missing != "", F.concat(F.lit("missing or of another type: "), missing)))
    at = F.when(F.col("__ks_at").rlike(UTC_TIME), F.col("__ks_at").try_cast("timestamp"))
    return fields.withColumns({"reason": reason, "occurred_at": at}).drop("__ks_json", "__ks_at")


def load_order_events(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One typed row for each order event of the input topic, in the tables of the folder ``output``.

    Only committed records are loaded. An event's row comes from its first
    record, and ``copies`` counts them all. Records that are no order events go
    unchanged to the table ``quarantine`` with a reason. Both tables become
    visible in one commit; where they stand already, as in a retry, nothing is
    written. Every committed record is one of an event's copies or in quarantine.
    """
    tables = VersionedTables(spark, output or new_run_dir(spark, "load_order_events"))
    if not tables.has(0):
        stage = new_run_dir(spark, "load_order_events_stage")
        try:
            committed = read_committed(input_topic(spark, folder, distinct=False), markers(spark, folder), exact_repeats=True)
            publish_atomic(committed, stage)
            records = parsed_orders(spark.read.schema(RECORD_SCHEMA).parquet(batch_dir(stage, 0)))
            first = F.min(F.struct("timestamp", "partition", "offset", "type", "account", "amount", "currency",
                                   "occurred_at", "note")).alias("first")
            events = (records.where(F.col("reason").isNull()).groupBy("event_id")
                      .agg(first, F.count(F.lit(1)).alias("copies")).select("event_id", "first.*", "copies"))
            quarantine = records.where(F.col("reason").isNotNull()).select(*RECORD_SCHEMA.fieldNames(), "reason")
            tables.commit(0, add={"events": events, "quarantine": quarantine})
        finally:
            remove_own_dir(spark, stage)
    return tables.read("events", EVENT_SCHEMA, version=0)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

LOADED_ORDER_EVENTS_SQL = """
WITH committed AS (
  SELECT * FROM (SELECT DISTINCT * FROM topic_records) r WHERE producer_id IS NULL OR 'COMMIT' = (
    SELECT arg_min(m.control, m."offset") FROM txn_markers m
    WHERE m.topic = r.topic AND m."partition" = r."partition" AND m.producer_id = r.producer_id
      AND m."offset" > r."offset")),
e AS (
  SELECT *, json_extract_string(value, '$.event_id') AS event_id, json_extract_string(value, '$.occurred_at') AS occurred
  FROM committed
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT'
    AND json_type(value, '$.event_id') = 'VARCHAR' AND json_type(value, '$.type') = 'VARCHAR'
    AND json_type(value, '$.currency') = 'VARCHAR'
    AND json_type(value, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') END)
SELECT event_id, json_extract_string(value, '$.type'),
       CASE WHEN json_type(value, '$.account') = 'VARCHAR' THEN json_extract_string(value, '$.account') END,
       CAST(json_extract_string(value, '$.amount') AS DECIMAL(38, 2)), json_extract_string(value, '$.currency'),
       CASE WHEN json_type(value, '$.occurred_at') = 'VARCHAR'
             AND regexp_full_match(occurred, '\\d{4}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d\\.\\d{3}Z')
            THEN TRY_CAST(occurred AS TIMESTAMPTZ) END,
       CASE WHEN json_type(value, '$.note') = 'VARCHAR' THEN json_extract_string(value, '$.note') END,
       "timestamp", "partition", "offset", count(*) OVER (PARTITION BY event_id)
FROM e QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY "timestamp", "partition", "offset") = 1
"""
