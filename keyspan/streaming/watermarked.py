"""A dedupe whose state is bounded by an event-time watermark.

Unlike the project's job, records that arrive behind the watermark are
discarded (Spark drops them before the state function sees them), and state
for an id is removed once the watermark has passed every time it could still
suppress. In exchange no snapshot of sightings is carried between batches:
state lives in Spark's state store. Each state holds the ids of one hash group of a
partition, as a state and a Python call for every single id would cost far
more than the comparisons.

For each id the rule is applied in arrival order: a record is a duplicate
when a remembered sighting lies within [t - L, t + R]; kept and dropped records
are both remembered. A sighting ``b`` can only matter to a future record with
``t >= watermark``, i.e. when ``b >= watermark - L``; older ones are pruned.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from keyspan.operators.dedupe import DEFAULT_DURATION_MS, window_bounds

STATE_SCHEMA = "ids ARRAY<BINARY>, times ARRAY<BIGINT>"
#: Hash groups of the ids of a partition.
GROUPS = 128


def _dedupe_group(look_back: int, look_ahead: int, columns: list[str]):
    def apply(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        seen: dict[bytes, list[int]] = defaultdict(list)
        if state.exists:
            for ident, t in zip(*state.get, strict=True):
                seen[bytes(ident)].append(t)
        # arrival order decides, so the group is walked in offset order over a sorted list for each id
        batch = pd.concat(list(chunks), ignore_index=True).sort_values("__ks_order", kind="stable")
        keep = []
        for ident, t in zip(batch["__ks_id"], batch["__ks_t"].tolist(), strict=True):
            if t != t:  # without a time there is nothing to compare
                keep.append(True)
                continue
            times = seen[bytes(ident)]
            i = bisect.bisect_left(times, t - look_back)
            keep.append(i == len(times) or times[i] > t + look_ahead)
            i = bisect.bisect_left(times, t, i)
            if i == len(times) or times[i] != t:
                times.insert(i, int(t))
        watermark = state.getCurrentWatermarkMs()
        live = [(ident, t) for ident, times in seen.items()
                for t in times[bisect.bisect_left(times, watermark - look_back):]]
        if live:
            ids, times = zip(*live, strict=True)
            state.update((list(ids), list(times)))
            state.setTimeoutTimestamp(max(max(times) + look_back + 1, watermark + 1))
        elif state.exists:
            state.remove()
        out = batch.loc[keep, columns]
        if len(out):
            yield out
    return apply


def watermarked_dedupe(records: DataFrame, lateness: str = "60 minutes",
                       duration_ms: int = DEFAULT_DURATION_MS) -> DataFrame:
    """Stream dedupe by value per partition with state bounded by a watermark on ``timestamp``.

    Records with a null value all pass, exact repeats within the lateness once. The output has the input's columns.
    """
    look_back, look_ahead = window_bounds(duration_ms)
    columns = records.columns
    # pandas would turn whole numbers beside nulls into floats, so they travel as text
    as_text = {f.name for f in records.schema if isinstance(f.dataType, IntegralType)}
    carried = StructType([StructField(f.name, StringType()) if f.name in as_text else f for f in records.schema])
    timed = records.withWatermark("timestamp", lateness)
    nulls = timed.where(F.col("value").isNull()).select(*columns).dropDuplicatesWithinWatermark(columns)
    grouped = (timed.where(F.col("value").isNotNull())
               .select(*[F.col(c).cast("string").alias(c) if c in as_text else c for c in columns],
                       F.unhex(F.sha2("value", 256)).alias("__ks_id"), F.unix_millis("timestamp").alias("__ks_t"),
                       F.coalesce("offset", F.lit((1 << 63) - 1)).alias("__ks_order"))
               .withColumn("__ks_group", F.pmod(F.xxhash64("__ks_id"), F.lit(GROUPS)))
               .groupBy("partition", "__ks_group"))
    kept = grouped.applyInPandasWithState(
        _dedupe_group(look_back, look_ahead, columns), outputStructType=carried, stateStructType=STATE_SCHEMA,
        outputMode="append", timeoutConf=GroupStateTimeout.EventTimeTimeout)
    return kept.select(*[F.col(f.name).cast(f.dataType) for f in records.schema]).unionByName(nulls)
