"""The sightings ledger: the dedupe's durable memory of every id it has seen.

A sighting is (scope, id, t). Kept and dropped records both add one, and null
ids add none, so the ledger never depends on a verdict. A later run restores
from it: its sightings count as arriving before every new record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyspan.functions.columns import col


def sightings(records: DataFrame, id: str | Column = "value", ts: str = "timestamp",
              scope: Sequence[str] = ("partition",), position: str = "offset") -> DataFrame:
    """One row per distinct (scope, id, t) with ``sightings``, the number of distinct
    records (positions) behind it."""
    scope = list(scope)
    return (records.where(col(id).isNotNull())
            .groupBy(*scope, col(id).alias("id"), F.col(ts).alias("t"))
            .agg(F.count_distinct(position).alias("sightings")))


def merge_ledger(prior: DataFrame, new: DataFrame, batch_id: Column | int,
                 scope: Sequence[str] = ("partition",)) -> DataFrame:
    """Upsert new sightings into a ledger: one row per (scope, id, t) with the smallest
    batch id of the triple in ``prior``, or ``batch_id`` when it is new."""
    scope = list(scope)
    b = batch_id if isinstance(batch_id, Column) else F.lit(int(batch_id)).cast("long")
    fresh = new.select(*scope, "id", "t", F.lit(None).cast("long").alias("batch_id"))
    return (prior.select(*scope, "id", "t", "batch_id").unionByName(fresh)
            .groupBy(*scope, "id", "t").agg(F.min("batch_id").alias("batch_id"))
            .withColumn("batch_id", F.coalesce("batch_id", b)))


def next_batch_id(prior: DataFrame) -> Column:
    """1 + the largest batch id of a ledger, as a scalar subquery column."""
    return prior.select(F.coalesce(F.max("batch_id") + 1, F.lit(0).cast("long"))).scalar()


def prune_ledger(ledger: DataFrame, retention_ms: int, scope: Sequence[str] = ("partition",)) -> DataFrame:
    """Keep sightings no more than ``retention_ms`` behind their scope's newest one
    (inclusive); one row per (scope, id, t) with the smallest batch id."""
    scope = list(scope)
    newest = ledger.groupBy(*scope).agg(F.max("t").alias("__ks_newest"))
    keep = F.unix_millis(F.col("t")) >= F.unix_millis(F.col("__ks_newest")) - F.lit(int(retention_ms))
    return (ledger.join(newest, on=scope, how="inner").where(keep)
            .groupBy(*scope, "id", "t").agg(F.min("batch_id").alias("batch_id")))
