"""Exact top-k search by inner product with multi-resolution segment statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Share of the pairs that the bounds must rule out before the others are scored one by one.
SPARSE = 0.9
_FOUND = "query_id long, vec_id long, score long"


def whole_vectors(vectors: list, scale: int) -> np.ndarray:
    """floor(scale * x) for each component, one row per vector; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    out = np.floor(out * scale)
    if np.abs(out).max(initial=0) >= 1 << 53:
        raise ValueError("a component is too large to be scored exactly")
    return out


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of equal segments, weighted so that inner products of two rows bound those of the vectors.

    In a segment of n components, x·y = n·mean(x)·mean(y) plus the inner
    product of what is left of x and y, which is n·dev(x)·dev(y) at most.
    """
    parts = vectors.reshape(len(vectors), segments, -1)
    weight = np.sqrt(parts.shape[2])
    return np.hstack([parts.mean(axis=2) * weight, parts.std(axis=2) * weight])


class TopK:
    """The ``k`` best candidates of each query so far, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.k = ids, k
        width = 1 << max(0, int(queries.shape[1]) - 1).bit_length()
        self.queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
        self.levels = [1 << i for i in range(width.bit_length() - 1)]
        self.statistics = [segment_statistics(self.queries, s) for s in self.levels]
        self.found = np.empty((0, 3), np.int64)  # query row, candidate id, score
        self.least = np.full(len(ids), -np.inf)  # a new candidate must reach this score
        self.scored = 0  # pairs that the bounds left

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        width = self.queries.shape[1]
        vectors = np.pad(vectors, ((0, 0), (0, max(0, width - vectors.shape[1]))))[:, :width]
        alive = self.ids[:, None] != ids[None, :]
        for segments, statistics in zip(self.levels, self.statistics):  # coarse to fine
            bound = statistics @ segment_statistics(vectors, segments).T
            alive &= bound + np.abs(bound) * 1e-9 + 1 >= self.least[:, None]
            some = alive.any(axis=0)
            ids, vectors, alive = ids[some], vectors[some], alive[:, some]
        largest = np.abs(self.queries).max(initial=0) * np.abs(vectors).max(initial=0) * width
        if largest >= 1 << 63:
            raise ValueError("a score is too large for a long")
        kind = np.int64 if largest >= 1 << 52 else float
        q, c = np.nonzero(alive)
        self.scored += len(q)
        if len(q) < (1 - SPARSE) * alive.size:
            exact = np.einsum("ij,ij->i", self.queries[q].astype(kind), vectors[c].astype(kind))
        else:
            exact = (self.queries.astype(kind, copy=False) @ vectors.T.astype(kind, copy=False))[q, c]
        better = exact >= self.least[q]
        q, c, exact = q[better], c[better], exact[better]
        new = np.column_stack([q, ids[c], exact.astype(np.int64)])
        rows = np.vstack([self.found, new])
        rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
        rank = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.found = rows[rank < self.k]
        last = rows[rank == self.k - 1]
        self.least[last[:, 0]] = last[:, 2]


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, block: int = 8192) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that ``is_query`` selects.

    Takes vec_id and embedding; scores use floor(``scale`` * component).
    Components or scores too large to be exact are an error.  Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller vec_id.  Rows with a query's vec_id are
    its own and no candidates; a repeated query is asked once.  Rows without
    an id, vector or finite components take no part.

    Queries are handled in blocks of about ``block``, the only rows that
    reach Spark's driver and that are sent to every task.  For a block, each
    task reads its candidates once.  Bounds on the score from segment means
    and deviations, coarse to fine, rule out pairs of query and candidate
    before the rest is scored, and only k rows per query leave the task.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    asked = usable.where("asks").dropDuplicates(["vec_id"]).select("vec_id", "embedding")
    blocks = -(-asked.count() // block)

    def search(number: int) -> DataFrame:
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).collect()
        shared = spark.sparkContext.broadcast(
            (np.array([r[0] for r in rows], np.int64), whole_vectors([r[1] for r in rows], scale)))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, queries = shared.value
            best = TopK(ids, queries, k)
            for batch in batches:
                for at in range(0, batch.num_rows, 1024):
                    part = batch.slice(at, 1024)
                    best.offer(part["vec_id"].to_numpy(), whole_vectors(part["embedding"].to_pylist(), scale))
            q, c, score = best.found.T
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[q], c, score)], names=["query_id", "vec_id", "score"])

        return usable.select("vec_id", "embedding").mapInArrow(scan, _FOUND)

    found = spark.createDataFrame([], _FOUND)
    for number in range(blocks):
        found = search(number) if number == 0 else found.union(search(number))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
