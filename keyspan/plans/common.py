"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyspan.sources.records import (MARKER_SCHEMA, PLAIN_RECORD_SCHEMA, RECORD_SCHEMA, distinct_records,
                                     read_records, table_path)

# the shipped settings of the project's jobs
DURATION_MS = 300_000        # dedupe window: 150,000 ms back and 150,000 ms ahead
RETENTION_MS = 3_600_000     # sightings are forgotten 60 minutes behind stream time
JOIN_WINDOW_MS = 300_000     # join band: 300,000 ms either way
REKEY_PARTITIONS = 12        # partitions of the re-keyed intermediate topic


def input_topic(spark: SparkSession, folder: str, distinct: bool = True) -> DataFrame:
    """The input topic ``topic_records``, checked against the record envelope."""
    df = read_records(spark, table_path(folder, "topic_records"), RECORD_SCHEMA)
    return distinct_records(df) if distinct else df


def join_side(spark: SparkSession, folder: str, name: str, distinct: bool = True) -> DataFrame:
    """A join input (``left_records`` or ``right_records``), without producer ids."""
    df = read_records(spark, table_path(folder, name), PLAIN_RECORD_SCHEMA)
    return distinct_records(df) if distinct else df


def markers(spark: SparkSession, folder: str) -> DataFrame:
    return read_records(spark, table_path(folder, "txn_markers"), MARKER_SCHEMA)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))
