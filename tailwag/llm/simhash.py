"""SimHash near-duplicate groups, with BK-trees over shards of the fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwag.llm.components import connected
from tailwag.llm.rows import ROW_KEY, bound_batches, row_key, with_key
from tailwag.session import checkpoint_dir


def fingerprint(text: Column, shingle: int = 4, seed: int = 42) -> Column:
    """The 64-bit SimHash of a text's word shingles, as a signed long.

    Words are runs of anything but ASCII white space, A-Z in lower case.
    Shingles of ``shingle`` words joined by a space count as often as they
    occur; a shorter text is one shingle, and one without words (or null)
    has fingerprint 0.  A bit is set if it is set in over half of the
    shingles' XXH64 hashes.
    """
    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from xxhash import xxh64_intdigest

        powers = np.uint64(1) << np.arange(63, -1, -1, dtype=np.uint64)
        for texts in batches:
            out = np.zeros(len(texts), np.uint64)
            for i, text in enumerate(texts):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split()
                if not words:
                    continue
                joined = b" ".join(words)
                ends = np.cumsum([len(w) + 1 for w in words])
                starts = np.concatenate([[0], ends[:-1]])
                n = max(1, len(words) - shingle + 1)
                spans = zip(starts[:n].tolist(), (ends[-n:] - 1).tolist())
                hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in spans], dtype=">u8")
                bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1).sum(axis=0, dtype=np.int64)
                out[i] = powers[bits * 2 > n].sum(dtype=np.uint64)
            yield pa.array(out.view(np.int64))

    return of(text)


class Forest:
    """BK-trees, one per shard: the edge to a child is its Hamming distance to the parent."""

    def __init__(self, points: np.ndarray, shards: np.ndarray):
        """``shards`` numbers the tree of each point and is sorted."""
        n = len(points)
        self.points, self.root = points, np.searchsorted(shards, shards)
        self.edge, self.parent = np.zeros(n, np.int64), np.full(n, -1)
        waiting = np.flatnonzero(self.root != np.arange(n))
        at = self.root[waiting]
        while len(waiting):  # all points descend one level; the first to take an edge becomes its child
            edge = np.bitwise_count(points[waiting] ^ points[at]).astype(np.int64)
            _, first, which = np.unique(at * 65 + edge, return_index=True, return_inverse=True)
            self.parent[waiting[first]], self.edge[waiting[first]] = at[first], edge[first]
            at = waiting[first][which]
            below = at != waiting
            waiting, at = waiting[below], at[below]
        self.children = np.argsort(self.parent, kind="stable")
        ordered = self.parent[self.children]
        self.first = np.searchsorted(ordered, np.arange(n))
        self.last = np.searchsorted(ordered, np.arange(n), side="right")

    def within(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, point) of one tree at most ``radius`` bits apart, following only edges that can lead there."""
        q, node = queries, self.root[queries]
        while len(q):
            apart = np.bitwise_count(self.points[q] ^ self.points[node]).astype(np.int64)
            near = apart <= radius
            yield q[near], node[near]
            fan = self.last[node] - self.first[node]
            q, apart = np.repeat(q, fan), np.repeat(apart, fan)
            step = np.arange(len(q)) - np.repeat(np.cumsum(fan) - fan, fan)
            node = self.children[np.repeat(self.first[node], fan) + step]
            follow = np.abs(self.edge[node] - apart) <= radius
            q, node = q[follow], node[follow]


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of ``a[i]`` and ``b[i]``; a label is the smallest member of its set."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        if not apart.any():
            return labels
        np.minimum.at(labels, high[apart], low[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def near_links(prints: DataFrame, radius: int = 4, blocks: int = 6, crowd: int = 4096) -> DataFrame:
    """Links (a, b) that join all fingerprints ``fp`` at most ``radius`` bits apart, directly or over others.

    Two such fingerprints agree in ``blocks - radius`` of ``blocks`` parts of
    their bits, so for each choice of parts the fingerprints that agree there
    form a shard, and every near pair meets in one.  A shard's fingerprints
    go into a BK-tree and query it.  Shards of more than ``crowd`` rows are
    cut into pieces, and each pair of pieces shares a tree, so no task holds
    a whole crowd.  A tree yields one link per fingerprint at most, never
    all pairs of a group.
    """
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen)
             for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(m).cast("long")).alias("bits"))
                     for i, m in enumerate(signed)])
    sharded = prints.select("fp", F.explode(keys).alias("k")).select("fp", "k.part", "k.bits")
    crowds = (
        sharded.groupBy("part", "bits").count().where(F.col("count") > crowd)
        .select("part", "bits", F.ceil(F.col("count") / crowd).cast("int").alias("pieces"))
    )
    pieces = F.coalesce("pieces", F.lit(1))
    own = F.pmod(F.xxhash64("fp"), pieces).cast("int")
    spread = (
        sharded.join(crowds, ["part", "bits"], "left").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), pieces - 1)))
        .select("fp", "part", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    shard = ["part", "bits", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points, shards in whole_shards(batches):
            forest, labels = Forest(points, shards), np.arange(len(points))
            for at in range(0, len(points), 2048):
                for q, node in forest.within(np.arange(at, min(at + 2048, len(points))), radius):
                    labels = merge(labels, q, node)
            joined = labels != np.arange(len(points))
            yield pa.RecordBatch.from_arrays(
                [pa.array(points[joined].view(np.int64)), pa.array(points[labels[joined]].view(np.int64))], names=["a", "b"])

    return spread.repartition(*shard).sortWithinPartitions(*shard).mapInArrow(link, "a long, b long")


def whole_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sorted rows of each batch as (fingerprints, shard numbers), with no shard in two batches or alone in one."""
    held = None
    for batch in batches:
        columns = [c.to_numpy() for c in batch.columns]
        held = columns if held is None else [np.concatenate(c) for c in zip(held, columns)]
        if len(held[0]):
            new = np.any([c[1:] != c[:-1] for c in held[1:]], axis=0)
            last = int(np.flatnonzero(new)[-1]) + 1 if new.any() else 0
            yield from _crowded([c[:last] for c in held])
            held = [c[last:] for c in held]
    if held is not None:
        yield from _crowded(held)


def _crowded(columns: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if len(columns[0]):
        new = np.any([c[1:] != c[:-1] for c in columns[1:]], axis=0)
        shards = np.concatenate([[0], np.cumsum(new)])
        many = np.bincount(shards)[shards] > 1
        if many.any():
            yield columns[0][many].view(np.uint64), shards[many]


def near_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row per input row: its key columns, doc_id, fp (the
    fingerprint as a long), near (a fingerprint that names the group) and
    component_id, the smallest doc_id of the group (null if no member has
    an id).  Null and blank texts share fingerprint 0.  Equal fingerprints
    are joined before the search, so copies add no work to it.
    """
    checkpoint_dir(docs.sparkSession)
    bound_batches(docs.sparkSession)
    marked = docs.select(*row_key("doc_id", "text"), "doc_id", fingerprint(F.col("text"), shingle).alias("fp")).checkpoint()
    prints = marked.groupBy("fp").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = connected(near_links(prints.select("fp"), radius), "a", "b").select(F.col("node").alias("fp"), "root")
    grouped = prints.join(roots, "fp", "left").select("fp", "least", F.coalesce("root", "fp").alias("near"))
    least = grouped.groupBy("near").agg(F.min("least").alias("component_id")).checkpoint()  # lets Spark split large groups below
    members = grouped.select("fp", "near").join(least, "near").checkpoint()
    return marked.join(members, "fp").select(*ROW_KEY, "doc_id", "fp", "near", "component_id")


def keep_one(docs: DataFrame, **search) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest doc_id."""
    first = F.min(F.struct(F.col("doc_id").isNull(), *ROW_KEY)).alias("first")
    kept = near_groups(docs, **search).groupBy("near").agg(first).select(*(F.col(f"first.{k}") for k in ROW_KEY))
    return (
        with_key(docs, row_key("doc_id", "text")).join(kept, list(ROW_KEY), "left_semi")
        .dropDuplicates(ROW_KEY).select("row.*")
    )
