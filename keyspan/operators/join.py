"""Windowed inner join of two keyed record sets.

A left record l and a right record r pair when their keys are equal and not
null and ``|l.t - r.t| <= window_ms`` (both ends inclusive; either may come
first). Every matching pair is one output row.

A join on the key alone is quadratic per key and sends a hot key to one task.
Instead the band condition becomes an equi-join on (key, time cell): the right
side falls in the cell of its own time, the left side is copied into the (at
most three) cells of width ``window_ms + 1`` that its band touches. Each pair
meets in exactly one cell, so no pair is produced twice, and a hot key is
spread over its time cells. The exact band test is a residual filter. A cell
that is still too large for a task is split by adaptive execution, which
gives each part a copy of the other side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyspan.functions.columns import col, epoch_ms, floor_div, join_values

DEFAULT_WINDOW_MS = 300_000


def window_join(left: DataFrame, right: DataFrame, key: str = "key", ts: str = "timestamp",
                window_ms: int = DEFAULT_WINDOW_MS, right_key: str | None = None,
                right_ts: str | None = None, exact_repeats: bool = False) -> DataFrame:
    """Pairs of ``left`` and ``right`` rows with equal non-null keys within ``window_ms``.

    Returns columns ``l`` and ``r`` (structs holding every column of the left
    and right row) and ``l_t``, ``r_t`` (event times in ms). With
    ``exact_repeats`` identical input rows count once (a map-side combined
    ``distinct`` on each side first).
    """
    if window_ms is None or int(window_ms) < 0:
        raise ValueError(f"join window must be non-negative, got {window_ms!r}")
    w = int(window_ms)
    cell = w + 1
    right_key = right_key or key
    right_ts = right_ts or ts
    if exact_repeats:
        left, right = left.distinct(), right.distinct()
    lt = epoch_ms(col(ts), left.schema[ts].dataType)
    rt = epoch_ms(col(right_ts), right.schema[right_ts].dataType)
    # The rows become structs after the join, so columns that nobody reads are neither copied nor shuffled.
    l_names, r_names = ({c: f"__ks_{side}{i}" for i, c in enumerate(df.columns)} for side, df in (("l", left), ("r", right)))
    lside = (left.select(*[F.col(c).alias(n) for c, n in l_names.items()],
                         F.col(key).alias("__ks_jk"), lt.alias("l_t"))
             .where(F.col("__ks_jk").isNotNull() & F.col("l_t").isNotNull())
             .withColumn("__ks_jc", F.explode(F.sequence(floor_div(F.col("l_t") - w, cell),
                                                         floor_div(F.col("l_t") + w, cell)))))
    rside = (right.select(*[F.col(c).alias(n) for c, n in r_names.items()],
                          F.col(right_key).alias("__ks_jk"), rt.alias("r_t"))
             .where(F.col("__ks_jk").isNotNull() & F.col("r_t").isNotNull())
             .withColumn("__ks_jc", floor_div(F.col("r_t"), cell)))
    pairs = lside.join(rside, on=["__ks_jk", "__ks_jc"], how="inner")
    return pairs.where(F.abs(F.col("l_t") - F.col("r_t")) <= w).select(
        F.struct(*[F.col(n).alias(c) for c, n in l_names.items()]).alias("l"), "l_t",
        F.struct(*[F.col(n).alias(c) for c, n in r_names.items()]).alias("r"), "r_t")


def unmatched(left: DataFrame, right: DataFrame, position: list[str], key: str = "key",
              ts: str = "timestamp", window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Rows of ``left`` with no ``right`` row of the same non-null key within ``window_ms``.

    A semi band join on (key, time cell) finds the left rows that do match;
    ``position`` names a left row, so the matched set is a narrow distinct of
    positions and the answer an anti join on them. Unlike listing the pairs,
    the work per hot key does not grow with the number of pairs. Left rows
    with a null key or time never match and are returned.
    """
    w = int(window_ms)
    cell = w + 1
    lt = epoch_ms(col(ts), left.schema[ts].dataType)
    rt = epoch_ms(col(ts), right.schema[ts].dataType)
    probes = (left.select(*position, F.col(key).alias("__ks_jk"), lt.alias("l_t"))
              .where(F.col("__ks_jk").isNotNull() & F.col("l_t").isNotNull())
              .withColumn("__ks_jc", F.explode(F.sequence(floor_div(F.col("l_t") - w, cell),
                                                          floor_div(F.col("l_t") + w, cell)))))
    targets = (right.select(F.col(key).alias("__ks_rk"), rt.alias("r_t"))
               .where(F.col("__ks_rk").isNotNull() & F.col("r_t").isNotNull())
               .withColumn("__ks_rc", floor_div(F.col("r_t"), cell)))
    cond = ((F.col("__ks_jk") == F.col("__ks_rk")) & (F.col("__ks_jc") == F.col("__ks_rc"))
            & (F.abs(F.col("l_t") - F.col("r_t")) <= w))
    matched = probes.join(targets, cond, "left_semi").select(*position).distinct()
    return left.join(matched, on=position, how="left_anti")


def partner_counts(left: DataFrame, right: DataFrame, key: str = "key", ts: str = "timestamp",
                   window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Per key with a :func:`window_join` pair: ``pairs``, and the ``left_records`` and ``right_records`` in them.

    No pair is built. Records are first counted per key and millisecond. The
    partners of time ``t`` are then the running count up to ``t + window_ms``
    less the one before ``t - window_ms``. Both are read in the time cell of
    ``t``, next to the counts of that cell and its neighbours, so a hot key is
    spread over its cells and each group holds a bounded number of times.
    """
    w = int(window_ms)
    cell = w + 1

    def times(df: DataFrame, is_left: int) -> DataFrame:
        return df.select(F.col(key).alias("key"), epoch_ms(col(ts), df.schema[ts].dataType).alias("t"),
                         F.lit(is_left).alias("l"), F.lit(1 - is_left).alias("r"))

    counts = (times(left, 1).unionByName(times(right, 0)).where("key IS NOT NULL AND t IS NOT NULL")
              .groupBy("key", "t").agg(F.sum("l").alias("l"), F.sum("r").alias("r")))
    own = floor_div(F.col("t"), cell)

    def point(at: Column, in_cell: Column, sign: int) -> Column:
        return F.struct(at.alias("at"), in_cell.alias("cell"), F.lit(sign).alias("sign"))

    # sign 0 adds the counts of t to a cell, 1 and -1 read the running counts for t
    points = counts.select("*", F.inline(F.array(
        *[point(F.col("t"), own + shift, 0) for shift in (-1, 0, 1)],
        point(F.col("t") + w, own, 1), point(F.col("t") - w - 1, own, -1))))
    so_far = (Window.partitionBy("key", "cell").orderBy("at", F.abs("sign"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    adds = F.col("sign") == 0
    partners = (points.withColumn("l_sum", F.sum(F.when(adds, F.col("l")).otherwise(0)).over(so_far))
                .withColumn("r_sum", F.sum(F.when(adds, F.col("r")).otherwise(0)).over(so_far))
                .where(~adds).groupBy("key", "cell", "t", "l", "r")
                .agg(F.sum(F.col("sign") * F.col("l_sum")).alias("l_near"),
                     F.sum(F.col("sign") * F.col("r_sum")).alias("r_near")))
    return (partners.groupBy("key")
            .agg(F.sum(F.col("l") * F.col("r_near")).alias("pairs"),
                 F.sum(F.when(F.col("r_near") > 0, F.col("l")).otherwise(0)).alias("left_records"),
                 F.sum(F.when(F.col("l_near") > 0, F.col("r")).otherwise(0)).alias("right_records"))
            .where("pairs > 0"))


def joined_records(pairs: DataFrame, key: str = "key",
                   joiner: Callable[[Column, Column], Column] = join_values) -> DataFrame:
    """Project window_join pairs of records to joined records.

    ``value`` is built by ``joiner`` (default ``left=<l>, right=<r>``); the
    timestamp is the later of the two; the pair is named by both positions.
    """
    return pairs.select(
        F.col("l")[key].alias("key"),
        joiner(F.col("l")["value"], F.col("r")["value"]).alias("value"),
        F.greatest(F.col("l")["timestamp"], F.col("r")["timestamp"]).alias("timestamp"),
        F.col("l")["partition"].alias("left_partition"),
        F.col("l")["offset"].alias("left_offset"),
        F.col("r")["partition"].alias("right_partition"),
        F.col("r")["offset"].alias("right_offset"))
