"""Transactional topics: read-committed views and transaction outcomes.

A control marker ends its producer's transaction in that partition: the
producer's records at offsets after its previous marker there and before this
one. Records after a producer's last marker form a still-open transaction.

Each record needs the producer's next marker in its partition: an as-of
lookup, done with a chunked running ``last(..., ignorenulls)`` over the union
of records and markers, grouped by (topic, partition, producer) and ordered by
offset. One producer holding most of a partition still spreads over chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyspan.operators.running import DEFAULT_CHUNK_SPAN, chunk_of, next_value

_GROUP = ["topic", "partition", "producer_id"]


def with_closing_marker(records: DataFrame, markers: DataFrame,
                        chunk_span: int = DEFAULT_CHUNK_SPAN, exact_repeats: bool = False) -> DataFrame:
    """Add ``marker_offset`` and ``marker_control`` (null while the transaction is open)
    to every record with a producer id; records without one get nulls.

    Records with a producer and markers share one shuffle on (topic, partition,
    producer, offset chunk); with ``exact_repeats`` identical record rows are
    removed first (map-side combined). Other records need no marker and no
    such shuffle. Each chunk's first marker comes from narrow rows.
    """
    cols = records.columns
    has_producer = F.col("producer_id").isNotNull()
    plain, sent = records.where(~has_producer), records.where(has_producer)
    narrow = sent.select(*_GROUP, "offset")
    if exact_repeats:
        plain, sent = plain.distinct(), sent.distinct()
    recs = sent.withColumn("__ks_kind", F.lit(1))
    mark_struct = F.struct(F.col("offset").alias("offset"), F.col("control").alias("control"))
    marks = markers.select(*_GROUP, "offset", mark_struct.alias("__ks_mark"), F.lit(0).alias("__ks_kind"))
    chunk = chunk_of(F.col("offset"), chunk_span)
    u = recs.unionByName(marks, allowMissingColumns=True).withColumn("__ks_chunk", chunk)
    places = narrow.unionByName(marks, allowMissingColumns=True).withColumn("__ks_chunk", chunk)
    # markers sort after records at an equal offset, so "at or after" finds the closing one
    u = next_value(u, _GROUP, "__ks_chunk", [F.col("offset"), -F.col("__ks_kind")],
                   F.col("__ks_mark"), "__ks_next", summary_from=places)
    closed = (u.where(F.col("__ks_kind") == 1)
              .select(*cols, F.col("__ks_next")["offset"].alias("marker_offset"),
                      F.col("__ks_next")["control"].alias("marker_control")))
    return closed.unionByName(plain.select(*cols), allowMissingColumns=True)


def read_committed(records: DataFrame, markers: DataFrame,
                   chunk_span: int = DEFAULT_CHUNK_SPAN, exact_repeats: bool = False) -> DataFrame:
    """Records a read-committed consumer sees: no producer id, or a committed transaction.

    ``exact_repeats``: the records are a dump that may repeat a record as
    identical rows; each then appears once.
    """
    cols = records.columns
    tagged = with_closing_marker(records, markers, chunk_span, exact_repeats)
    visible = F.col("producer_id").isNull() | (F.col("marker_control") == F.lit("COMMIT"))
    return tagged.where(F.coalesce(visible, F.lit(False))).select(*cols)


def transaction_outcomes(records: DataFrame, markers: DataFrame,
                         chunk_span: int = DEFAULT_CHUNK_SPAN, exact_repeats: bool = False) -> DataFrame:
    """One row per marker and per open transaction with outcome, size and offset range."""
    tagged = with_closing_marker(records.where(F.col("producer_id").isNotNull()), markers, chunk_span,
                                 exact_repeats)
    sizes = (tagged.groupBy(*_GROUP, "marker_offset")
             .agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"),
                  F.max("offset").alias("last_offset")))
    closed = (markers.select(*_GROUP, F.col("offset").alias("marker_offset"),
                             F.col("control").alias("outcome"))
              .join(sizes, on=[*_GROUP, "marker_offset"], how="left")
              .withColumn("records", F.coalesce(F.col("records"), F.lit(0).cast("long"))))
    open_ = sizes.where(F.col("marker_offset").isNull()).withColumn("outcome", F.lit("OPEN"))
    cols = [*_GROUP, "marker_offset", "outcome", "records", "first_offset", "last_offset"]
    return closed.select(*cols).unionByName(open_.select(*cols))
