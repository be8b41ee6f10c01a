"""Exact top-k search by inner product, pruned with segment statistics from coarse to fine.

A vector is cut into segments.  The inner product of two segments is at most
length * mean * mean + deviation * deviation, where a deviation is the length of
the segment less its mean.  Summed over a few long segments this gives a cheap
upper bound, over more and shorter ones a tighter one.  Only candidates whose
bound reaches a query's k-th best score so far go on, and the survivors' exact
integer products are computed.  (In distances: lower bounds first, exact
distances for survivors.)

Queries are taken in blocks of at most about ``BLOCK`` vectors, a bounded
broadcast each; every block is held against all candidates, which stay where
they are.  A task returns its own k best for each query of the block.

Defined results: components are floor(1024 * x); a vector that is null or holds
a null or non-finite component takes no part, nor does a row without an id; a
shorter vector counts as filled up with zeros; ties go to the smaller id; rows
that repeat an id are candidates of their own, but an id is asked once, with the
smallest of its vectors, and never finds rows with its own id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8192    # queries held against the candidates at a time
TILE = 1024     # candidates compared at a time
LEVELS = (4, 16)
SCALE = 1024
ROUNDING = 1e-9 ** 0.5  # share of both vectors' lengths that bounds have to spare


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """The lists of ``column`` as rows of integers, cut or filled up with zeros to ``width``."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    width = int(sizes.max(initial=1)) if width is None else width
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.zeros((len(sizes), width), np.int64)
    out[row[place < width], place[place < width]] = flat[place < width]
    return out


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Per segment root(length) * mean, then the deviations; the product of two rows bounds the inner product.

    The last column makes the bound larger by a billionth of the two vectors'
    lengths, far more than rounding can take from it.
    """
    cuts = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))[:-1]
    length = np.diff(np.r_[cuts, vectors.shape[1]])
    values = vectors.astype(np.float64)
    mean = np.add.reduceat(values, cuts, axis=1) / np.sqrt(length)
    spread = np.sqrt(np.maximum(np.add.reduceat(values * values, cuts, axis=1) - mean * mean, 0))
    size = np.sqrt((values * values).sum(axis=1, keepdims=True))
    return np.hstack([mean, spread, size * ROUNDING])


class _Best:
    """The k best (score, id) of each query so far."""

    def __init__(self, queries: int, k: int) -> None:
        self.score = np.full((queries, k), np.iinfo(np.int64).min)
        self.id = np.full((queries, k), np.iinfo(np.int64).max)

    def offer(self, query: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        """Take in candidates, given by query in ascending order."""
        touched, first, count = np.unique(query, return_index=True, return_counts=True)
        k = self.score.shape[1]
        owner = np.concatenate([query, np.repeat(touched, k)])
        score = np.concatenate([score, self.score[touched].ravel()])
        vec_id = np.concatenate([vec_id, self.id[touched].ravel()])
        order = np.lexsort((vec_id, ~score, owner))  # ~score falls as the score rises and cannot overflow
        begin = np.cumsum(count + k) - (count + k)
        top = order[begin[:, None] + np.arange(k)]
        self.score[touched], self.id[touched] = score[top], vec_id[top]


def _search(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray, k: int) -> _Best:
    best = _Best(len(ids), k)
    levels = [_statistics(queries, n) for n in LEVELS]
    for batch in batches:
        vectors, vec_ids = _matrix(batch.column(1), queries.shape[1]), batch.column(0).to_numpy()
        for at in range(0, len(vec_ids), TILE):
            tile, tile_ids = vectors[at:at + TILE], vec_ids[at:at + TILE]
            floor = best.score[:, -1].astype(np.float64)
            coarse, fine = [_statistics(tile, n) for n in LEVELS]
            query, row = np.nonzero(levels[0] @ coarse.T >= floor[:, None])
            for part in range(0, len(query), 1 << 17):
                q, r = query[part:part + (1 << 17)], row[part:part + (1 << 17)]
                near = np.einsum("ij,ij->i", levels[1][q], fine[r]) >= floor[q]
                q, r = q[near], r[near]
                score = np.einsum("ij,ij->i", queries[q], tile[r])
                good = (score >= best.score[q, -1]) & (tile_ids[r] != ids[q])
                if good.any():
                    best.offer(q[good], score[good], tile_ids[r][good])
    return best


def search(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other rows of ``vectors`` (vec_id, embedding) for each query."""
    usable = vectors.where("vec_id is not null and embedding is not null").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = usable.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"),
                          is_query.alias("asked"))
    asked = whole.where("asked").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = 1 + asked.count() * 5 // (4 * BLOCK)  # a quarter of room, as hashing fills blocks unevenly
    candidates = whole.select("vec_id", "vector")
    found = []
    for block in range(blocks):
        held = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if held.num_rows == 0:
            continue
        ids = held.column(0).to_numpy()
        queries = _matrix(held.column(1).combine_chunks())

        def run(batches: Iterator[pa.RecordBatch], ids: np.ndarray = ids, queries: np.ndarray = queries) -> Iterator[pa.RecordBatch]:
            best = _search(batches, ids, queries, k)
            query, place = np.nonzero(best.id != np.iinfo(np.int64).max)
            yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(best.id[query, place]),
                                              pa.array(best.score[query, place])], names=["query_id", "vec_id", "score"])

        found.append(candidates.mapInArrow(run, "query_id long, vec_id long, score long"))
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
