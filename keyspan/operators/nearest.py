"""How far each record is from the nearest earlier arrival with its id.

Where :func:`keyspan.operators.dedupe.flag_duplicates` answers whether a
window of one duration holds an earlier arrival, this measures the distance,
so that one pass serves every duration.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keyspan.functions.columns import epoch_ms, floor_div
from keyspan.operators.dedupe import stream_time


def nearest_sightings(records: DataFrame, id: str, ts: str, order: str, scope: Sequence[str], reach_ms: int,
                      retention_ms: int) -> DataFrame:
    """The scope, ``order`` and time ``t`` (ms) of each record with an id, with its nearest earlier arrivals.

    ``back_ms`` is the distance to the nearest sighting of the id at or before
    the record's time, ``ahead_ms`` to the nearest at or after it; both only
    count records that arrived earlier, up to ``reach_ms`` away and within the
    retention, and are null without one. Identical rows count once.

    Time is cut into cells, and a record also stands in the neighbouring cell
    that its reach touches, so a busy id spreads over tasks. Each task walks
    its cells in arrival order and holds the distinct times of one id in one
    cell, at most ``2 * reach_ms`` numbers and those in reach beside them.
    """
    scope = list(scope)
    cell = 2 * reach_ms
    # the id itself can be long; its digest travels instead
    digest = F.sha2(F.col(id), 256).alias("id")
    narrow = records.where(F.col(id).isNotNull()).select(*scope, F.col(order).cast("long").alias("seq"),
                                                         F.col(ts).alias("time"), digest)
    timed = stream_time(narrow, "id", "time", ["seq"], scope, out="floor", exact_repeats=True)
    timed = timed.withColumn("t", epoch_ms("time", narrow.schema["time"].dataType)).where(F.col("t").isNotNull())
    home = floor_div(F.col("t"), cell)
    cells = F.array_distinct(F.array(floor_div(F.col("t") - reach_ms, cell), floor_div(F.col("t") + reach_ms, cell)))
    floor = F.coalesce(F.col("floor") - retention_ms, F.col("t") - reach_ms).alias("floor")
    keys = [*scope, "id", "cell"]
    placed = (timed.select(*scope, "id", "seq", "t", floor, home.alias("home"), F.explode(cells).alias("cell"))
              .select(*keys, "seq", "t", "floor", (F.col("home") == F.col("cell")).alias("asks"))
              .repartition(*keys).sortWithinPartitions(*keys, "seq"))
    out = StructType([*[placed.schema[c] for c in scope], StructField("seq", LongType()), StructField("t", LongType()),
                      StructField("back_ms", LongType()), StructField("ahead_ms", LongType())])

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, seen = None, array("q")
        for batch in batches:
            back, ahead = [], []
            for key, t, floor in zip(zip(*(batch[c] for c in keys)), batch["t"].tolist(), batch["floor"].tolist()):
                if key != current:
                    current, seen = key, array("q")
                before = bisect_right(seen, t)
                near = seen[before - 1] if before else None
                back.append(t - near if near is not None and near >= max(floor, t - reach_ms) else None)
                after = bisect_left(seen, max(floor, t))
                near = seen[after] if after < len(seen) else None
                ahead.append(near - t if near is not None and near <= t + reach_ms else None)
                if not before or seen[before - 1] != t:
                    seen.insert(before, t)
            found = batch.assign(back_ms=pd.array(back, "Int64"), ahead_ms=pd.array(ahead, "Int64"))
            yield found.loc[found["asks"], out.fieldNames()]

    return placed.mapInPandas(walk, out)
