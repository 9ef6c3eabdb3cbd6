"""Record topics: the fixed envelope schema, reading, validation and repeats.

A topic dump is a Parquet table whose rows are records in the envelope a topic
consumer sees. ``(topic, partition, offset)`` names one log position; a dump
may hold the same record twice, identical in every column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

POSITION = ["topic", "partition", "offset"]

RECORD_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("producer_id", LongType()),
])

# the join inputs carry the envelope without a producer id
PLAIN_RECORD_SCHEMA = StructType([f for f in RECORD_SCHEMA.fields if f.name != "producer_id"])

MARKER_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("producer_id", LongType()),
    StructField("control", StringType()),
])


class EnvelopeError(ValueError):
    """The input does not hold valid records of the expected envelope."""


def table_path(folder: str, name: str) -> str:
    """Path of the table ``name`` in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Fail unless ``df`` has exactly the columns and types of ``schema`` (in any order)."""
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in schema.fields}
    if have != want:
        missing = sorted(set(want) - set(have))
        extra = sorted(set(have) - set(want))
        wrong = sorted(n for n in set(have) & set(want) if have[n] != want[n])
        raise EnvelopeError(f"record envelope mismatch: missing={missing} extra={extra} wrong_type={wrong}")
    return df.select(*schema.fieldNames())


def read_records(spark: SparkSession, path: str, schema: StructType = RECORD_SCHEMA,
                 streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a topic dump from the earliest record, checked against ``schema``.

    As a stream the reader declares the schema and follows the folder holding
    the file (files are picked up in modification order); a path naming a
    single file is followed through a glob filter on its name.
    """
    if not streaming:
        return check_schema(spark.read.parquet(path), schema)
    check_schema(spark.read.parquet(path), schema)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder).select(*schema.fieldNames())
    return reader.parquet(path).select(*schema.fieldNames())


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def distinct_records(df: DataFrame, position: list[str] = POSITION) -> DataFrame:
    """One row per log position; exact repeats in the dump count once.

    A dump repeats a record only as an identical row, so whole-row ``distinct``
    (a hash aggregation with map-side combining) is enough and is cheaper than
    keeping the first row per position. :func:`validated_records` checks the
    assumption when a dump is not trusted.
    """
    return df.distinct()


def conflicting_positions(df: DataFrame, position: list[str] = POSITION) -> DataFrame:
    """Log positions that carry two different rows.

    One aggregation: the smallest and largest whole row per position differ
    exactly when the position holds more than one distinct row.
    """
    rest = [c for c in df.columns if c not in position]
    row = F.struct(*[F.col(c) for c in rest])
    return (df.groupBy(*position)
            .agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
            .where(~F.col("lo").eqNullSafe(F.col("hi")))
            .select(*position))


def validated_records(df: DataFrame, schema: StructType = RECORD_SCHEMA,
                      position: list[str] = POSITION) -> DataFrame:
    """Distinct records, after failing on a schema mismatch or a conflicting position."""
    df = check_schema(df, schema)
    bad = conflicting_positions(df, position).limit(1).collect()
    if bad:
        raise EnvelopeError(f"log position {tuple(bad[0])} carries two different rows")
    return distinct_records(df, position)
