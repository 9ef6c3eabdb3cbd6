"""An archive of a record topic, by day, in files that stay few."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyspan.functions.columns import epoch_ms, floor_div, utc_date
from keyspan.sources.growing import FAN_IN, GrowingTable
from keyspan.sources.records import RECORD_SCHEMA
from keyspan.sources.versions import DAY, VersionedTables
from keyspan.streaming.state import DAY_MS, KEPT_VERSIONS, without


def _records(tables: VersionedTables, fan_in: int = FAN_IN) -> GrowingTable:
    return GrowingTable(tables, "records", RECORD_SCHEMA, floor_div(epoch_ms("timestamp"), DAY_MS), fan_in)


class Archive:
    """``foreachBatch`` handler: every distinct record once, laid out by the UTC day of its timestamp.

    New records and merged files become visible in one commit, so readers never
    miss a record or see it twice. A batch that is tried again is skipped.

    A batch is compared with the archived records of its own days and offsets
    only; the files of other days, and blocks of other offsets, are not read.
    """

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = FAN_IN, kept_versions: int = KEPT_VERSIONS):
        self.tables = VersionedTables(spark, folder)
        self.records = _records(self.tables, fan_in)
        self.kept_versions = kept_versions

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.tables.spark = batch.sparkSession
        newest = self.tables.newest()
        if batch_id <= newest:
            return
        reach = batch.groupBy(self.records.day.alias(DAY)).agg(F.min("offset").alias("low"), F.max("offset").alias("high")).collect()
        records = batch.distinct()
        if reach:
            known = self.records.read(newest, [r.day for r in reach]).where(
                F.col("offset").between(min(r.low for r in reach), max(r.high for r in reach)))
            records = without(records, known, batch.columns)
        add, drop = self.records.changes(records, newest)
        self.tables.commit(batch_id, add=add, drop=drop)
        self.tables.remove_replaced(self.kept_versions)


def archived_records(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """The records in an archive folder with their UTC ``day``, of one day or of all."""
    tables = VersionedTables(spark, folder)
    days = None if day is None else [(day - dt.date(1970, 1, 1)).days]
    return _records(tables).read(tables.newest(), days).withColumn(DAY, utc_date("timestamp"))
