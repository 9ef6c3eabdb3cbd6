"""Running (prefix) aggregates along an arrival order, split into chunks.

A plain ``Window.partitionBy(group).orderBy(seq)`` puts a whole group in one
task. When one group (a log partition, a producer) may hold a large share of
all rows, that task becomes the bottleneck. These helpers cut each group into
chunks of the ordering column, aggregate every chunk, carry the result of
earlier (or later) chunks into each chunk as one more row, and finish inside it
with a window partitioned by (group, chunk). No task sees more than one
chunk of raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyspan.functions.columns import floor_div

DEFAULT_CHUNK_SPAN = 1 << 20

_OWN = "__ks_own"


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on null-safe key equality; ``right`` key columns are dropped.

    Null-safe equality keeps null keys matched and infers no ``isnotnull``
    filters that would be pushed into the left input.
    """
    renamed = right.select(*[F.col(k).alias(f"__ks_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__ks_r_{k}"))
    return left.join(renamed, cond, "left").drop(*[f"__ks_r_{k}" for k in keys])


def chunk_of(seq: Column, span: int) -> Column:
    return floor_div(seq.cast("long"), span)


def prior_max(df: DataFrame, group: Sequence[str], chunk: str, order: Sequence[Column],
              value: Column, out: str, summary_from: DataFrame | None = None,
              ties: bool = False) -> DataFrame:
    """Add ``out`` = max(value) over rows strictly earlier in ``order`` in the group.

    ``chunk`` must be a column of ``df`` that is non-decreasing along ``order``
    within each group. Nulls in ``value`` are ignored; ``out`` is null when no
    earlier row has a value. ``summary_from`` may supply the chunk maxima from
    a cheaper source with the same rows up to exact repeats (a maximum does
    not change with repeats), such as the input before repeats are removed.
    Rows that are equal in ``order`` count as earlier in an arbitrary order,
    or with ``ties``, which needs one BIGINT order column, not at all.
    """
    v = "__ks_pm_v"
    cmax = "__ks_pm_cmax"
    df = df.withColumn(v, value)
    source = df if summary_from is None else summary_from.withColumn(v, value)
    per_chunk = source.groupBy(*group, chunk).agg(F.max(v).alias(cmax))
    w_chunks = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(*group, chunk, F.max(cmax).over(w_chunks).alias(v)).where(F.col(v).isNotNull())
    rows = _with_carried(df, carried)
    w_rows = Window.partitionBy(*group, chunk)
    if ties:  # the carried rows have no order, which sorts first
        w_rows = w_rows.orderBy(*order).rangeBetween(Window.unboundedPreceding, -1)
    else:
        w_rows = w_rows.orderBy(_OWN, *order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn(out, F.max(v).over(w_rows)).where(_OWN).drop(v, _OWN)


def next_value(df: DataFrame, group: Sequence[str], chunk: str, order: Sequence[Column],
               value: Column, out: str, summary_from: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = the first non-null ``value`` at or after each row in ``order``.

    Used as an as-of lookup: rows of one kind carry a value (a marker), the
    others receive the nearest following one within their group.
    ``summary_from`` may supply the per-chunk first values from a cheaper source
    with the same chunks and values, such as narrow rows of the input before
    repeats are removed.
    """
    v = "__ks_nv_v"
    cfirst = "__ks_nv_cfirst"
    df = df.withColumn(v, value)
    source = df if summary_from is None else summary_from.withColumn(v, value)
    # the earliest non-null value of each chunk, by order
    ordered = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], F.col(v).alias("v"))
    per_chunk = source.groupBy(*group, chunk).agg(F.min(F.when(F.col(v).isNotNull(), ordered))["v"].alias(cfirst))
    w_chunks = (Window.partitionBy(*group).orderBy(F.col(chunk).desc())
                .rowsBetween(Window.unboundedPreceding, -1))
    carried = (per_chunk.select(*group, chunk, F.last(cfirst, ignorenulls=True).over(w_chunks).alias(v))
               .where(F.col(v).isNotNull()))
    w_rows = (Window.partitionBy(*group, chunk).orderBy(_OWN, *[o.desc() for o in order])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (_with_carried(df, carried).withColumn(out, F.last(v, ignorenulls=True).over(w_rows))
            .where(_OWN).drop(v, _OWN))


def _with_carried(df: DataFrame, carried: DataFrame) -> DataFrame:
    """``df`` and, as one further row in each chunk, what other chunks hand on to it.

    As a row it goes through the window's own shuffle, so ``df`` is not shuffled for a join with it.
    """
    return df.withColumn(_OWN, F.lit(True)).unionByName(carried.withColumn(_OWN, F.lit(False)), allowMissingColumns=True)
