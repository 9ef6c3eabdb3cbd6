"""Record topics on a Kafka cluster, through Spark's Kafka connector.

The connector package (``spark-sql-kafka``) must be on the classpath. What
reaches it are the options below, which can be looked at without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def source_options(servers: str, topic: str, read_committed: bool = False) -> dict[str, str]:
    """Options that read ``topic`` from its earliest record."""
    if not servers or not topic:
        raise ValueError("a broker address and a topic are required")
    return {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": "earliest",
            "kafka.isolation.level": "read_committed" if read_committed else "read_uncommitted"}


def sink_options(servers: str) -> dict[str, str]:
    """Options that write with an idempotent producer; each row names its topic."""
    if not servers:
        raise ValueError("a broker address is required")
    return {"kafka.bootstrap.servers": servers, "kafka.enable.idempotence": "true", "kafka.acks": "all"}


def read_kafka(spark: SparkSession, servers: str, topic: str, streaming: bool = False,
               read_committed: bool = False, text: bool = True) -> DataFrame:
    """A topic from its earliest record; key and value as text, or else as the bytes they are."""
    reader = spark.readStream if streaming else spark.read
    df = reader.format("kafka").options(**source_options(servers, topic, read_committed)).load()
    kind = "string" if text else "binary"
    return df.select("topic", "partition", "offset", "timestamp", F.col("key").cast(kind).alias("key"),
                     F.col("value").cast(kind).alias("value"))


def write_kafka(rows: DataFrame, servers: str) -> None:
    """Append rows of ``topic``, ``key`` and ``value`` (text or bytes) to the topics that they name."""
    rows.select("topic", "key", "value").write.format("kafka").options(**sink_options(servers)).save()
