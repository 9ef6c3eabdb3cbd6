"""Consumer-group offsets and log positions.

``committed_offset`` is the next offset a group will read. A group's position
in a partition is its latest commit by time (ties: the larger offset), even
when that commit moved back to replay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyspan.functions.columns import floor_div
from keyspan.operators.running import DEFAULT_CHUNK_SPAN, chunk_of

_LOG = ["topic", "partition"]


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (group_id, topic, partition): committed_offset and commit_time of the latest commit."""
    latest = F.max(F.struct("commit_time", "committed_offset"))
    return (commits.groupBy("group_id", *_LOG).agg(latest.alias("__ks_last"))
            .select("group_id", *_LOG, F.col("__ks_last")["committed_offset"].alias("committed_offset"),
                    F.col("__ks_last")["commit_time"].alias("last_commit_time")))


def resume_from_commits(records: DataFrame, commits: DataFrame, group: str, topic: str) -> DataFrame:
    """Records of ``topic`` at or after the group's position; a partition the group
    never committed is read from its earliest record."""
    positions = (latest_commits(commits.where((F.col("group_id") == group) & (F.col("topic") == topic)))
                 .select(*_LOG, F.col("committed_offset").alias("__ks_pos")))
    cols = records.columns
    return (records.where(F.col("topic") == topic)
            .join(positions, on=_LOG, how="left")
            .where(F.col("__ks_pos").isNull() | (F.col("offset") >= F.col("__ks_pos")))
            .select(*cols))


def next_commits(processed: DataFrame, group: str, commit_time=None) -> DataFrame:
    """Commits that advance ``group`` past every processed record: max offset + 1 per partition."""
    when = commit_time if commit_time is not None else F.current_timestamp()
    return (processed.groupBy(*_LOG).agg((F.max("offset") + 1).alias("committed_offset"))
            .select(F.lit(group).alias("group_id"), *_LOG, "committed_offset",
                    when.alias("commit_time"), F.lit(None).cast("string").alias("metadata")))


def end_offsets(*logs: DataFrame) -> DataFrame:
    """1 + the largest offset per (topic, partition) over any number of log tables."""
    u = None
    for df in logs:
        part = df.select(*_LOG, "offset")
        u = part if u is None else u.unionByName(part)
    return u.groupBy(*_LOG).agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(commits: DataFrame, *logs: DataFrame) -> DataFrame:
    """How far each group's latest commit trails the end of each log."""
    ends = end_offsets(*logs)
    return (latest_commits(commits).join(ends, on=_LOG, how="left")
            .withColumn("lag", F.col("end_offset") - F.col("committed_offset"))
            .select("group_id", *_LOG, "committed_offset", "last_commit_time", "end_offset", "lag"))


def offset_gaps(occupied: DataFrame, chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Maximal runs of unoccupied offsets between the first and last occupied offset of each log.

    ``occupied`` holds (topic, partition, offset) rows, repeats allowed. The
    next occupied offset is found inside chunks of the offset range; the first
    row of the next non-empty chunk closes the last row of a chunk.
    """
    occ = occupied.select(*_LOG, "offset").distinct().withColumn("__ks_chunk", chunk_of(F.col("offset"), chunk_span))
    firsts = occ.groupBy(*_LOG, "__ks_chunk").agg(F.min("offset").alias("__ks_first"))
    after = firsts.select(*_LOG, "__ks_chunk", F.lead("__ks_first").over(
        Window.partitionBy(*_LOG).orderBy("__ks_chunk")).alias("__ks_next_chunk_first"))
    nxt = F.coalesce(F.lead("offset").over(Window.partitionBy(*_LOG, "__ks_chunk").orderBy("offset")),
                     F.col("__ks_next_chunk_first"))
    return (occ.join(after, on=[*_LOG, "__ks_chunk"], how="left")
            .withColumn("__ks_next", nxt)
            .where(F.col("__ks_next") > F.col("offset") + 1)
            .select(*_LOG, (F.col("offset") + 1).alias("first_missing"),
                    (F.col("__ks_next") - 1).alias("last_missing"),
                    (F.col("__ks_next") - F.col("offset") - 1).alias("missing")))


#: Log positions that one bitmap covers.
_BITMAP_SPAN = 32_768


def _bits_below(bits: Column, end: Column) -> Column:
    """How many of the first ``end`` positions a bitmap has."""
    whole = floor_div(end, 8).cast("int")
    next_byte = F.coalesce(F.conv(F.hex(F.substring(bits, whole + 1, F.lit(1))), 16, 10).cast("int"), F.lit(0))
    below = F.bit_count(next_byte.bitwiseAND((F.pow(F.lit(2), F.pmod(end, F.lit(8))) - 1).cast("int")))
    return F.bitmap_count(F.substring(bits, F.lit(1), whole)) + below


def replayed_stretches(commits: DataFrame, *logs: DataFrame) -> DataFrame:
    """Where a group's commit is lower than the one before it, and how many records it read again.

    Log positions are gathered into bitmaps, so repeated rows count once, a
    busy partition is combined before the shuffle, and a stretch meets one row
    for each 32,768 positions instead of one for each record.
    """
    group = ["group_id", *_LOG]
    before = F.lag("committed_offset").over(Window.partitionBy(*group).orderBy("commit_time", "committed_offset"))
    moved = (commits.select(*group, "commit_time", "committed_offset").distinct().withColumn("to_offset", before)
             .where(F.col("committed_offset") < F.col("to_offset"))
             .select(*group, F.col("commit_time").alias("moved_at"), F.col("committed_offset").alias("from_offset"),
                     "to_offset"))
    every = reduce(DataFrame.unionByName, [df.select(*_LOG, "offset") for df in logs])
    held = (every.groupBy(*_LOG, chunk_of(F.col("offset"), _BITMAP_SPAN).alias("__ks_chunk"))
            .agg(F.bitmap_construct_agg(F.pmod("offset", F.lit(_BITMAP_SPAN))).alias("__ks_bits")))
    first, last = (chunk_of(c, _BITMAP_SPAN) for c in (F.col("from_offset"), F.col("to_offset") - 1))
    start = F.col("__ks_chunk") * _BITMAP_SPAN
    low = F.greatest(F.col("from_offset") - start, F.lit(0))
    high = F.least(F.col("to_offset") - start, F.lit(_BITMAP_SPAN))
    within = _bits_below(F.col("__ks_bits"), high) - _bits_below(F.col("__ks_bits"), low)
    return (moved.withColumn("__ks_chunk", F.explode(F.sequence(first, last)))
            .join(held, [*_LOG, "__ks_chunk"], "left")
            .groupBy(*moved.columns).agg(F.coalesce(F.sum(within), F.lit(0)).alias("records")))
