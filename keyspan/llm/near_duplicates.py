"""Group near-duplicate documents by SimHash fingerprints compared exactly in tiles.

Every pair of different fingerprints is decided: by an exclusive-or and a bit
count, or by the population counts alone, since two fingerprints differ in at
least as many bits as their population counts do. Tiles hold fingerprints of
one population count, so most pairs of tiles never meet. The work still grows
with the square of the number of different fingerprints; tiles keep each task
small and spread the pairs over the cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyspan.llm.columns import add_columns, as_bytes, named, unused
from keyspan.llm.components import connected_components
from keyspan.llm.storage import settle
from keyspan.llm.words import spaced_words

BITS = 64
SEED = 42
#: Fingerprints in a tile that moves between executors, and in a part of it that is compared at once.
TILE, PART = 32_768, 256
#: Shingles whose bits are counted at once.
CHUNK = 65_536
#: The quarters of a fingerprint, whose population counts bound the distance more closely than the total does.
QUARTERS = np.array([0xFFFF << s for s in (0, 16, 32, 48)], dtype=np.uint64)


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit number.

    A bit is set when more than half of the hashed shingles have it set. A
    text with fewer words than ``shingle`` is one shingle; one without words,
    or null, gives zero.
    """
    words = spaced_words(text.lower() if text else None)
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
    hash64 = xxhash.xxh64_intdigest
    hashes = np.array([hash64(b" ".join(run), SEED) for run in runs], dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[i:i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the column ``name``, the SimHash of the lower-cased text's word shingles."""
    def prepare():
        return lambda texts: [[fingerprint(raw, shingle) for raw in as_bytes(texts)]]

    return add_columns(docs, f"{name} bigint", prepare, named(text).cast("string"))


def join_matches(count: int, left: np.ndarray, right: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
    """For each of ``count`` nodes the least node it is linked to by the pairs, directly or not."""
    roots = np.arange(count) if roots is None else roots
    while True:
        a, b = roots[left], roots[right]
        apart = a != b
        if not apart.any():
            return roots
        np.minimum.at(roots, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (jumped := roots[roots]).tobytes() != roots.tobytes():
            roots = jumped


def _parts(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The order that puts alike population counts together, and each part's start and least and greatest counts."""
    counts = np.bitwise_count(prints[:, None] & QUARTERS).astype(np.int16)
    order = np.lexsort(counts.T[::-1])
    starts = np.arange(0, len(prints), PART)
    ordered = counts[order]
    return order, starts, np.minimum.reduceat(ordered, starts), np.maximum.reduceat(ordered, starts)


def link_tiles(first: np.ndarray, second: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within ``radius`` bits, of one tile or between two.

    The links form a spanning forest of the close pairs: no close pair is left
    apart, and a tile of very many near copies gives no more links than it has
    fingerprints.
    """
    own = second is None
    a, starts_a, low_a, high_a = _parts(first)
    b, starts_b, low_b, high_b = (a, starts_a, low_a, high_a) if own else _parts(second)
    values = first if own else np.concatenate([first, second])
    shift = 0 if own else len(first)
    rows, columns = first[a], (first if own else second)[b]
    roots = np.arange(len(values))
    for i, start in enumerate(starts_a):
        gaps = np.maximum(0, np.maximum(low_b - high_a[i], low_a[i] - high_b)).sum(axis=1)
        part = rows[start:start + PART, None]
        for j in np.flatnonzero(gaps <= radius):
            if own and j < i:
                continue
            at = starts_b[j]
            near = np.bitwise_count(part ^ columns[at:at + PART]) <= radius
            if near.any():
                x, y = np.nonzero(near)
                roots = join_matches(len(values), a[start + x], b[at + y] + shift, roots)
    linked = np.flatnonzero(roots != np.arange(len(values)))
    return values[linked], values[roots[linked]]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """``a, b``: links that connect all of the different fingerprints ``prints`` within ``radius`` bits."""
    counted = prints.select("fingerprint", F.bit_count("fingerprint").cast("int").alias("ones"))
    sizes = dict(counted.groupBy("ones").count().collect())  # at most one row for each population count
    if not sizes:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b"))
    tiles = F.array(*[F.lit(-(-sizes.get(n, 0) // TILE)) for n in range(BITS + 1)])

    def tiles_of(ones: Column) -> Column:
        return F.get(tiles, ones).cast("int")

    packed = (counted.withColumn("tile", F.pmod(F.xxhash64("fingerprint"), tiles_of(F.col("ones"))).cast("int"))
              .groupBy("ones", "tile").agg(F.collect_list("fingerprint").alias("prints")))

    # A tile meets itself, its later neighbours of the same population count, and all tiles of near counts.
    me = F.struct(F.col("ones").alias("ones"), F.col("tile").alias("tile"))
    others = F.flatten(F.transform(
        F.sequence(F.greatest(F.lit(0), F.col("ones") - radius), F.least(F.lit(BITS), F.col("ones") + radius)),
        lambda n: F.transform(F.filter(F.sequence(F.lit(0), F.greatest(tiles_of(n), F.lit(1)) - 1),
                                       lambda t: t < tiles_of(n)),
                              lambda t: F.struct(n.alias("ones"), t.alias("tile")))))
    meetings = packed.withColumn("other", F.explode(others)).select(
        F.least(me, F.col("other")).alias("low"), F.greatest(me, F.col("other")).alias("high"), "prints")

    def compare(_key: tuple, table: pa.Table) -> pa.Table:
        sides = [v.values.to_numpy(zero_copy_only=False).view(np.uint64) for v in table.column("prints")]
        a, b = link_tiles(sides[0], sides[1] if len(sides) > 1 else None, radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return meetings.groupBy("low", "high").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """``key, fingerprint, component_id`` for each row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the least key that links lead to, the row's own
    included. Documents without words share the fingerprint zero and are
    linked like any others. A null key takes part but is never the least, so a
    component of rows without keys has a null id. Repeated rows stay.
    """
    prints = settle(with_fingerprints(docs.select(named(key), named(text)), text, shingle)
                    .select(named(key), "fingerprint"))
    different = prints.groupBy("fingerprint").agg(F.min(named(key)).alias("least"))
    links = connected_components(near_links(different.select("fingerprint"), radius))
    rooted = (different.join(links, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    components = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = settle(rooted.join(components, "root").select("fingerprint", "component_id"))
    return prints.join(classes, "fingerprint").select(named(key), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                     radius: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate component: the one with the least key.

    Rows that share key and text count as one document. A document without a
    key stays, since no other can be named in its place.
    """
    dropped, dropped_print, own_print = unused(docs, "_dropped", "_dropped_print", "_print")
    others = (near_duplicates(docs, key, text, shingle, radius).filter(named(key) != F.col("component_id"))
              .select(named(key).alias(dropped), F.col("fingerprint").alias(dropped_print)).distinct())
    same_key = named(key) == F.col(dropped)
    if docs.groupBy(named(key)).count().filter("count > 1").isEmpty():
        return docs.join(others, same_key, "left_anti")
    # Different texts may share a key, and only the near copy among them goes.
    prints = with_fingerprints(docs, text, shingle, own_print)
    kept = prints.join(others, same_key & (F.col(own_print) == F.col(dropped_print)), "left_anti")
    return kept.select(*[named(c) for c in docs.columns]).dropDuplicates([key, text])
