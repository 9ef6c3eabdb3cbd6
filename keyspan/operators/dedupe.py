"""Time-bounded duplicate removal by event id.

The rule, for a duration ``D`` in milliseconds with ``L = D // 2`` and
``R = D - L``:

    a record r is a duplicate if its id is not null and some record b with the
    same id (and scope) arrived before r with  r.t - L <= b.t <= r.t + R.

``b`` may itself be a duplicate, so a steady run of repeats keeps refreshing the
window; the first record to arrive wins even when a later one carries an
earlier time; a null id always passes and leaves no sighting. With a
retention ``RET``, ``b`` only counts when ``b.t >= S(r) - RET``, where ``S(r)``
is the largest time among earlier records of r's scope with a non-null id.

The rule never depends on another verdict, only on raw sightings, so a batch
form needs no iteration and no user-defined function.

How it runs
-----------
Records of one id and one millisecond look at the same stretch of time, so the
earliest arrival in it is found once for all of them. Sightings are first
reduced to one narrow row for each (scope, id, millisecond), combined before they
are shuffled. However many copies an id has, a window group then holds no more
rows than the duration has milliseconds.

Time is cut into cells of ``G = D + 1`` ms. The look-up interval
``[lo, hi] = [t - L, t + R]`` (``G`` points) always ends at or after the
last point of ``cell(lo)`` and never reaches past ``cell(lo) + 1``, so

    min arrival among b in [lo, hi] = min(suffix-min of cell(lo) from lo,
                                          prefix-min of cell(lo)+1 up to hi).

Two running ``min`` windows over (scope, id, cell) give it. Several cells go through
the shuffle together. Only where it is earlier than some record of that
millisecond is it joined back to the records, so most records have no partner, and
a small set of repeats is broadcast by adaptive execution without moving the
records at all. Text ids are compared by the first 128 bits of their SHA-256 digests.

Retention raises ``lo`` for records that come late by about the retention. Their
intervals can have any length up to ``G``, so each is put together from blocks of
1, 2, 4, ... ms whose earliest arrivals are aggregated beforehand
(:func:`_earliest_between`). Records further behind stream time find no counted
sighting and pass without comparison. With a retention, only narrow rows (scope, id, time,
position) are judged, and the records join the verdict in the end. With a stage
folder the narrow rows are written once with their stream time, and all steps read that table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, IntegralType, NumericType, StringType

from keyspan.functions.columns import col, epoch_ms, floor_div
from keyspan.operators.running import DEFAULT_CHUNK_SPAN, chunk_of, join_on_keys, prior_max

DEFAULT_DURATION_MS = 300_000
DEFAULT_RETENTION_MS = 3_600_000

_T = "__ks_t"
_ID = "__ks_id"
_SEQ = "__ks_seq"
_PHASE = "__ks_phase"
_CHUNK = "__ks_chunk"
_S = "__ks_stream_time"
_NEWEST = "__ks_newest"
_LO = "__ks_lo"
_HI = "__ks_hi"
_K = "__ks_cell"
_ROLE = "__ks_role"
_PA = "__ks_pa"
_PB = "__ks_pb"
_FIRST = "__ks_first"
_LAST = "__ks_last"
_EARLIEST = "__ks_earliest"
_PROBE = "__ks_probe"
_LATE = "__ks_late"
_SPREAD = "__ks_spread"
_BLOCK = "__ks_block"
_COPIES = "__ks_copies"

#: Time cells that go through the shuffle together, so that few sightings are needed in two places.
CELLS_TOGETHER = 8

_LEFT, _RIGHT, _QUERY = 1, 2, 3
#: Restored sightings precede every chunk of records.
_CONTEXT_CHUNK = -(1 << 63)


def window_bounds(duration_ms: int) -> tuple[int, int]:
    """Look-back and look-ahead of a dedupe window: (D // 2, D - D // 2)."""
    if duration_ms is None or int(duration_ms) < 1:
        raise ValueError(f"dedupe window duration must be at least 1 ms, got {duration_ms!r}")
    d = int(duration_ms)
    return d // 2, d - d // 2


def _resolve_ts(df: DataFrame, ts: str | Column) -> Column:
    dtype = df.select(col(ts)).schema[0].dataType
    return epoch_ms(col(ts), dtype)


def _compact(id: Column, dtype: DataType) -> Column:
    """The id as it is compared: of text, which can be long, the first 128 bits of the SHA-256 digest."""
    return F.unhex(F.substring(F.sha2(id.cast("binary"), 256), 1, 32)) if isinstance(dtype, (StringType, BinaryType)) else id


def flag_duplicates(df: DataFrame, id: str | Column, ts: str | Column,
                    order: Sequence[str | Column], duration_ms: int = DEFAULT_DURATION_MS,
                    scope: Sequence[str] = (), retention_ms: int | None = None,
                    context: DataFrame | None = None, out: str = "is_duplicate",
                    chunk_span: int = DEFAULT_CHUNK_SPAN,
                    stage_dir: str | None = None, exact_repeats: bool = False) -> DataFrame:
    """Add a boolean column ``out``: is the record a duplicate under the dedupe rule?

    Parameters
    ----------
    df: records, one row per record, or with ``exact_repeats`` a dump in which
        a record may appear several times as identical rows.
    id: the event id, any groupable expression (a column, a struct, a JSON field).
    ts: event time column (TIMESTAMP, or TIMESTAMP_NTZ read as UTC); compared in ms.
    order: arrival order, one or more columns compared lexicographically.
    duration_ms: window duration D; look-back D // 2, look-ahead D - D // 2.
    scope: columns that split the records into independent scopes (for
        example ``["partition"]``); empty for one global scope.
    retention_ms: forget sightings this far behind the scope's stream time.
        Needs a numeric first ``order`` column. ``None`` keeps every sighting.
    context: earlier sightings (scope columns, ``id``, ``t`` in ms) that count
        as arriving before every record of ``df``, such as a restored ledger.
    chunk_span: width of the chunks of the first order column used to compute
        stream time without putting a whole scope in one task.
    stage_dir: with a retention, a folder (in the shared checkpoint area) where
        narrow rows with their stream time are written once, so the main pass
        and the exact pass for the few records late by about the retention
        read that table instead of recomputing it. Without it the plan stays
        lazy and Spark recomputes the stream-time stage for the exact pass.
    exact_repeats: identical rows count once. They are combined before any
        shuffle of what is judged, so a record repeated a huge number of times
        does not land in one task there.
    """
    look_back, look_ahead = window_bounds(duration_ms)
    cell = int(duration_ms) + 1
    scope = list(scope)
    order_cols = [col(o) for o in order]
    if not order_cols:
        raise ValueError("an arrival order is required")
    user_cols = df.columns
    raw = df
    if exact_repeats:
        df = df.distinct()
    id_type = df.select(col(id)).schema[0].dataType
    compared = _compact(col(id), id_type)
    with_ctx = context is not None
    seq_fields = ([F.col(_PHASE)] if with_ctx else []) + list(order_cols)

    def prepared(frame: DataFrame) -> DataFrame:
        frame = frame.withColumn(_T, _resolve_ts(frame, ts)).withColumn(_ID, compared)
        if with_ctx:
            frame = frame.withColumn(_PHASE, F.lit(1))
        if len(seq_fields) == 1:
            return frame.withColumn(_SEQ, seq_fields[0])
        return frame.withColumn(_SEQ, F.struct(*[c.alias(f"s{i}") for i, c in enumerate(seq_fields)]))

    ctx = None
    if with_ctx:
        null_order = [F.lit(None).cast(df.select(o).schema[0].dataType) for o in order_cols]
        ctx = (context.select(*scope, _compact(F.col("id"), context.schema["id"].dataType).alias(_ID), F.col("t").cast("long").alias(_T))
               .where(F.col(_ID).isNotNull() & F.col(_T).isNotNull())
               .withColumn(_SEQ, F.struct(F.lit(0).alias("s0"),
                                          *[c.alias(f"s{i + 1}") for i, c in enumerate(null_order)])))

    if retention_ms is not None:
        # the verdict needs neither the texts nor the other columns; they are joined to it in the end
        narrow = [*scope, _T, _ID, _SEQ]
        base = prepared(raw).select(*narrow, *[c.alias(f"__ks_o{i}") for i, c in enumerate(order_cols)])
        if exact_repeats:
            base = base.groupBy(*base.columns).agg((F.count(F.lit(1)) > 1).alias(_COPIES))
        else:
            base = base.withColumn(_COPIES, F.lit(False))
        places = [F.col(f"__ks_o{i}") for i in range(len(order_cols))]
        first = df.select(order_cols[0]).schema[0].dataType
        if not isinstance(first, NumericType):
            raise ValueError("retention needs a numeric first arrival-order column")

        def chunk(position: Column) -> Column:
            return F.coalesce(chunk_of(position, chunk_span), F.lit(_CONTEXT_CHUNK + 1))

        # stream time: running max over non-null-id records strictly before each record;
        # chunk maxima do not change with repeats, so they come from the raw input
        summary = raw.select(*scope, _resolve_ts(raw, ts).alias(_T), F.when(col(id).isNotNull(), F.lit(True)).alias(_ID),
                             chunk(order_cols[0]).alias(_CHUNK))
        if with_ctx:
            # every record comes after the restored sightings, so stream time starts at their newest,
            # and those further behind it than the retention never count
            summary = summary.unionByName(ctx.select(*scope, _T, F.lit(True).alias(_ID), F.lit(_CONTEXT_CHUNK).alias(_CHUNK)))
            newest = ctx.groupBy(*scope).agg(F.max(_T).alias(_NEWEST))
            ctx = join_on_keys(ctx, newest, scope).where(F.col(_T) >= F.col(_NEWEST) - retention_ms).drop(_NEWEST)
        # records that share a position are not earlier than one another
        single = len(order_cols) == 1 and isinstance(first, IntegralType)
        records = prior_max(base.withColumn(_CHUNK, chunk(places[0])), scope, _CHUNK,
                            [places[0].cast("long")] if single else places,
                            F.when(F.col(_ID).isNotNull(), F.col(_T)), _S, summary_from=summary,
                            ties=single).select(*narrow, _COPIES, _S)
        records = records.withColumn(_LO, F.greatest(F.col(_T) - look_back, F.col(_S) - F.lit(int(retention_ms))))
        if stage_dir is not None:
            records = _written(records, stage_dir)
        sighted = records
    else:
        records = prepared(df).withColumn(_LO, F.col(_T) - look_back)
        # repeats change neither the first nor the last arrival
        sighted = prepared(raw).withColumn(_LO, F.col(_T) - look_back)
    records = records.withColumn(_HI, F.col(_T) + look_ahead)
    known = F.col(_ID).isNotNull() & F.col(_T).isNotNull() & F.col(_SEQ).isNotNull()
    late = F.coalesce(F.col(_LO) > F.col(_T) - look_back, F.lit(False))

    seen = sighted.where(known).select(*scope, _ID, _T, _SEQ, F.when(~late, F.col(_SEQ)).alias(_LAST))
    if with_ctx:
        seen = seen.unionByName(ctx.select(*scope, _ID, _T, _SEQ), allowMissingColumns=True)
    seen = seen.groupBy(*scope, _ID, _T).agg(F.min(_SEQ).alias(_FIRST), F.max(_LAST).alias(_LAST))
    repeated = (_earliest_around(seen, scope, look_back, look_ahead, cell).where(F.col(_EARLIEST) < F.col(_LAST))
                .select(*scope, _ID, _T, _EARLIEST))
    if retention_ms is None:
        return _compared(records, repeated, [*scope, _T], user_cols, out)
    verdicts = _compared(records.where(~late), repeated, [*scope, _T], [*narrow, _COPIES], out)
    late_records = records.where(late)
    asked = late_records.where(known & (F.col(_LO) <= F.col(_HI))).select(*scope, _ID, _LO, _HI).distinct()
    if stage_dir is not None:
        # few records ask; with their size known, Spark picks their ids' sightings without shuffling all others
        asked = _written(asked, f"{stage_dir}/_late/asked")
    verdicts = verdicts.unionByName(_compared(late_records, _earliest_between(asked, seen, scope, cell),
                                              [*scope, _LO, _HI], [*narrow, _COPIES], out))
    return _marked(prepared(raw), verdicts, narrow, [*scope, _SEQ], user_cols, out, exact_repeats)


def _written(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("errorifexists").parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _marked(records: DataFrame, verdicts: DataFrame, keys: list[str], position: list[str], user_cols: list[str],
            out: str, exact_repeats: bool) -> DataFrame:
    """``records`` with the verdict for their ``keys``; with ``exact_repeats`` each of them once.

    Only verdicts on duplicates and on what stands in the input several times are
    joined. Just the latter records need a ``distinct``, so all others are shuffled once at most.
    """
    spread = F.xxhash64(*keys)
    special = verdicts.where(F.col(out) | F.col(_COPIES)).select(*keys, F.col(out).alias("__ks_f_out"), _COPIES).distinct()
    theirs = special.select(spread.alias("__ks_f_spread"), *[F.col(c).alias(f"__ks_f_{c}") for c in position],
                            "__ks_f_out", _COPIES)
    same = F.col(_SPREAD) == F.col("__ks_f_spread")
    for c in position:
        same = same & F.col(c).eqNullSafe(F.col(f"__ks_f_{c}"))
    joined = records.select(*dict.fromkeys([*user_cols, *position]), spread.alias(_SPREAD)).join(theirs, same, "left")
    marked = [*user_cols, F.coalesce("__ks_f_out", F.lit(False)).alias(out)]
    if not exact_repeats:
        return joined.select(*marked)
    several = F.coalesce(_COPIES, F.lit(False))
    return joined.where(~several).select(*marked).unionByName(joined.where(several).select(*marked).distinct())


def _compared(records: DataFrame, earliest: DataFrame, keys: list[str], user_cols: list[str], out: str) -> DataFrame:
    """``records`` with the verdict: is the earliest arrival found for their id and ``keys`` before their own?

    Records without an id have no partner; a hash of their position spreads them over the tasks.
    """
    spread = F.xxhash64(_ID, *keys)
    found = earliest.select(spread.alias("__ks_f_spread"), *[F.col(c).alias(f"__ks_f_{c}") for c in [_ID, *keys]], _EARLIEST)
    same = (F.col(_SPREAD) == F.col("__ks_f_spread")) & (F.col(_ID) == F.col(f"__ks_f_{_ID}"))
    for c in keys:
        same = same & F.col(c).eqNullSafe(F.col(f"__ks_f_{c}"))
    joined = records.withColumn(_SPREAD, F.when(F.col(_ID).isNull(), F.xxhash64(_SEQ)).otherwise(spread)).join(found, same, "left")
    return joined.select(*user_cols, F.coalesce(F.col(_EARLIEST) < F.col(_SEQ), F.lit(False)).alias(out))


def _earliest_around(seen: DataFrame, scope: list[str], look_back: int, look_ahead: int, cell: int) -> DataFrame:
    """``seen`` with the earliest arrival among the sightings of its id in ``[t - look_back, t + look_ahead]``.

    Every row asks in the cell of its interval's start, and is a sighting in its own
    cell and, as the right neighbour, in the one before.
    """
    data = [F.lit(_LEFT), F.lit(_RIGHT)]
    roles = F.when(F.col(_LAST).isNotNull(), F.array(F.lit(_QUERY), *data)).otherwise(F.array(*data))
    is_q, t = F.col(_ROLE) == _QUERY, F.col(_T)
    own = floor_div(t, cell)
    # A block takes the sightings that its own ones ask for, so the roles need no shuffle of their own.
    width = CELLS_TOGETHER * cell
    home = floor_div(t, width)
    blocks = F.array_distinct(F.array(home, floor_div(t - look_ahead, width), floor_div(t + look_back, width)))
    seen = (seen.withColumn(_BLOCK, F.explode(blocks)).withColumn(_LAST, F.when(F.col(_BLOCK) == home, F.col(_LAST)))
            .repartition(*scope, _ID, _BLOCK))
    rows = (seen.withColumn(_ROLE, F.explode(roles))
            .withColumn(_K, F.when(is_q, floor_div(t - look_back, cell)).when(F.col(_ROLE) == _LEFT, own).otherwise(own - 1))
            .withColumn(_PA, F.when(is_q, t - look_back).when(F.col(_ROLE) == _LEFT, t))
            .withColumn(_PB, F.when(is_q, t + look_ahead).when(F.col(_ROLE) == _RIGHT, t)))
    group = Window.partitionBy(*scope, _ID, _BLOCK, _K)
    so_far = (Window.unboundedPreceding, Window.currentRow)
    suffix = group.orderBy(F.col(_PA).desc_nulls_last(), F.col(_ROLE).asc()).rowsBetween(*so_far)
    prefix = group.orderBy(F.col(_PB).asc_nulls_first(), F.col(_ROLE).asc()).rowsBetween(*so_far)
    return (rows.withColumn("__ks_suf", F.min(F.when(F.col(_ROLE) == _LEFT, F.col(_FIRST))).over(suffix))
            .withColumn("__ks_pre", F.min(F.when(F.col(_ROLE) == _RIGHT, F.col(_FIRST))).over(prefix))
            .where(is_q).withColumn(_EARLIEST, F.least("__ks_suf", "__ks_pre")))


def _earliest_between(asked: DataFrame, seen: DataFrame, scope: list[str], longest: int) -> DataFrame:
    """``asked`` (scope, id, ``lo``, ``hi``) with the earliest arrival among the sightings of the id in ``[lo, hi]``.

    An interval of up to ``longest`` ms falls into at most two blocks of each
    power of two, aligned to it. Sightings of the ids asked for are aggregated by
    block, and each interval takes the least of its blocks.
    """
    levels = range(longest.bit_length())
    pieces = []
    for k in levels:
        begin, end = -F.shiftright(-F.col(_LO), k), F.shiftright(F.col(_HI) + 1, k)
        for odd, block in ((begin, begin), (end, end - 1)):
            pieces.append(F.when((begin < end) & (F.pmod(odd, F.lit(2)) == 1),
                                 F.struct(F.lit(k).alias("size"), block.alias("block"))))
    ids = [*scope, _ID]

    def renamed(frame: DataFrame) -> list[Column]:
        return [F.col(c).alias(f"__ks_b_{c}") for c in ids]

    def same() -> Column:
        found = F.lit(True)
        for c in ids:
            found = found & F.col(c).eqNullSafe(F.col(f"__ks_b_{c}"))
        return found

    theirs = seen.join(asked.select(*renamed(asked)).distinct(), same(), "left_semi")
    sizes = [F.struct(F.lit(k).alias("size"), F.shiftright(F.col(_T), k).alias("block")) for k in levels]
    blocks = (theirs.select(*ids, _FIRST, F.inline(F.array(*sizes))).groupBy(*ids, "size", "block")
              .agg(F.min(_FIRST).alias(_EARLIEST)))
    blocks = blocks.select(*renamed(blocks), F.col("size").alias("__ks_size"), F.col("block").alias("__ks_block"), _EARLIEST)
    wanted = asked.select(*ids, _LO, _HI, F.inline(F.array_compact(F.array(*pieces))))
    at = same() & (F.col("size") == F.col("__ks_size")) & (F.col("block") == F.col("__ks_block"))
    return wanted.join(blocks, at).groupBy(*ids, _LO, _HI).agg(F.min(_EARLIEST).alias(_EARLIEST))


def dedupe(df: DataFrame, id: str | Column, ts: str | Column, order: Sequence[str | Column],
           duration_ms: int = DEFAULT_DURATION_MS, scope: Sequence[str] = (),
           retention_ms: int | None = None, context: DataFrame | None = None,
           chunk_span: int = DEFAULT_CHUNK_SPAN,
           stage_dir: str | None = None, exact_repeats: bool = False) -> DataFrame:
    """Keep the records that are not duplicates (see :func:`flag_duplicates`)."""
    flagged = flag_duplicates(df, id, ts, order, duration_ms, scope, retention_ms, context,
                              out="__ks_dup", chunk_span=chunk_span,
                              stage_dir=stage_dir, exact_repeats=exact_repeats)
    return flagged.where(~F.col("__ks_dup")).drop("__ks_dup")


def stream_time(df: DataFrame, id: str | Column, ts: str | Column, order: Sequence[str | Column],
                scope: Sequence[str] = (), out: str = "stream_time",
                chunk_span: int = DEFAULT_CHUNK_SPAN, exact_repeats: bool = False) -> DataFrame:
    """Add ``out``: the largest event time (ms) among earlier records of the scope with a
    non-null id; null for the first such record. The first order column must be numeric.
    With ``exact_repeats`` identical rows count once (a map-side combined ``distinct`` first)."""
    order_cols = [col(o) for o in order]
    summary = None
    if exact_repeats:
        summary = (df.withColumn(_T, _resolve_ts(df, ts)).withColumn(_ID, col(id))
                   .withColumn(_CHUNK, chunk_of(order_cols[0], chunk_span)))
        df = df.distinct()
    base = df.withColumn(_T, _resolve_ts(df, ts)).withColumn(_ID, col(id))
    base = base.withColumn(_CHUNK, chunk_of(order_cols[0], chunk_span))
    res = prior_max(base, list(scope), _CHUNK, order_cols,
                    F.when(F.col(_ID).isNotNull(), F.col(_T)), out, summary_from=summary)
    return res.drop(_T, _ID, _CHUNK)
