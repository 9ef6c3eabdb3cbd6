"""Exact top-k search by inner product over integer vectors, one term at a time.

A term is a dimension. Its posting list holds the candidates that have it and
their weights. For each non-zero component of a query, the weighted postings
are added into a dense array of scores, one for each candidate of the block.
The best of each block are selected by partitioning, and blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Candidates and queries in a block.
CANDIDATES, QUERIES = 16_384, 2_048


def integer_vectors(frame: DataFrame, key: Column, vector: Column, scale: int) -> DataFrame:
    """``id, v``: each component times ``scale``, rounded down; vectors with a null or non-finite component are left out."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    whole = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return (frame.select(key.cast("bigint").alias("id"), doubles.alias("v"))
            .filter(F.col("id").isNotNull() & F.col("v").isNotNull() & whole)
            .select("id", F.transform("v", lambda x: F.floor(x * scale).cast("bigint")).alias("v")))


class Postings:
    """The posting list of each term over a block of candidates."""

    def __init__(self, vectors: np.ndarray):
        self.count = len(vectors)
        self.lists = []
        for weights in np.ascontiguousarray(vectors.T):
            at = np.flatnonzero(weights)
            # A list that nearly all candidates are on is added without positions.
            self.lists.append((None, weights) if 4 * len(at) > self.count else (at, weights[at]))

    def scores(self, query: np.ndarray) -> np.ndarray:
        total = np.zeros(self.count, query.dtype)
        for term in np.flatnonzero(query[:len(self.lists)]).tolist():
            at, weights = self.lists[term]
            if at is None:
                total += weights * query[term]
            else:
                total[at] += weights * query[term]
        return total


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """The positions of the ``k`` highest scores; of equal ones at the edge, the first."""
    if len(scores) <= k:
        return np.arange(len(scores))
    edge = np.partition(scores, -k)[-k]
    above = np.flatnonzero(scores > edge)
    return np.append(above, np.flatnonzero(scores == edge)[:k - len(above)])


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows, the shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        values = vector.values.to_numpy(zero_copy_only=False)
        row[:len(values)] = values
    return out


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` candidates with the highest inner product.

    Both inputs have ``id`` and ``v``, an array of whole numbers; see
    ``integer_vectors``. Ties go to the smaller id. A candidate with the
    query's own id is left out; identical rows count once. Shorter vectors count
    as filled up with zeros. With fewer candidates all are returned, with
    none no row.

    Every block of queries meets every block of candidates in a task of its own.
    """
    vectors, queries = vectors.distinct(), queries.distinct()
    blocks = [max(1, -(-frame.count() // size)) for frame, size in ((vectors, CANDIDATES), (queries, QUERIES))]

    def placed(frame: DataFrame, own: int, is_query: bool) -> DataFrame:
        """Each row once for each block of the other side."""
        mine = F.pmod(F.xxhash64("id"), F.lit(blocks[own])).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - own] - 1)))
        packed = (frame.groupBy(mine.alias("mine")).agg(F.sort_array(F.collect_list(F.struct("id", "v"))).alias("rows"))
                  .withColumn("other", other))
        names = ("query_block", "block") if is_query else ("block", "query_block")
        return packed.select(F.col("mine").alias(names[0]), F.col("other").alias(names[1]),
                             F.lit(is_query).alias("is_query"), "rows")

    def search(_key: tuple, table: pa.Table) -> pa.Table:
        sides = {q: r.values for q, r in zip(table.column("is_query").to_pylist(), table.column("rows"), strict=True)}
        found: list[tuple[np.ndarray, ...]] = []
        if len(sides) == 2:
            width = max(len(v) for side in sides.values() for v in side.field("v")) if sides else 0
            (ids, rows), (asked, wanted) = ((side.field("id").to_numpy(), _matrix(side.field("v"), width))
                                            for side in (sides[False], sides[True]))
            most = int(np.abs(rows).max(initial=0)) * int(np.abs(wanted).max(initial=0)) * max(width, 1)
            if most < 1 << 31:
                rows, wanted = rows.astype(np.int32), wanted.astype(np.int32)
            postings = Postings(rows)
            for number, (query, vector) in enumerate(zip(asked.tolist(), wanted, strict=True)):
                scores = postings.scores(vector)
                at = best(scores, k + int(np.searchsorted(ids, query, "right") - np.searchsorted(ids, query)))
                at = at[ids[at] != query]
                found.append((np.full(len(at), query), np.full(len(at), number), ids[at], scores[at].astype(np.int64)))
        columns = zip(*found, strict=True) if found else [[np.empty(0, np.int64)]] * 4
        return pa.table(dict(zip(("query_id", "query", "vec_id", "score"), map(np.concatenate, columns), strict=True)))

    met = (placed(vectors, 0, False).unionAll(placed(queries, 1, True).select(
        "block", "query_block", "is_query", "rows")))
    found = met.groupBy("block", "query_block").applyInArrow(
        search, "query_id bigint, query bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
