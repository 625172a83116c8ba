"""Exact Jaccard join of documents by their word shingles, with pivots and the triangle inequality."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwag.llm.components import connected
from tailwag.llm.rows import ROW_KEY, bound_batches, likely, row_key
from tailwag.llm.simhash import merge
from tailwag.session import checkpoint_dir

#: Shingles that a task counts at once, and shingles it may call common overall: a bound on what every task receives.
COUNTED, COMMON = 4_000_000, 1 << 20
#: Rows of a region that are parted by their outlines; larger regions go on whole.
PARTED = 1 << 14
#: Parts of a fine outline, and shingles of the smallest set that has one: 64 parts hardly tell long texts apart.
FINE, LONG = 1 << 10, 900


def shingles(text: str | None, size: int = 4) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct runs of ``size`` words; a shorter text is one run, one without words has none."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    runs = np.zeros(max(1, len(words) - size + 1), np.uint64)
    for i in range(min(size, len(words))):
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(runs)]
    runs ^= runs >> np.uint64(32)
    return np.unique(runs * np.uint64(0xD6E8FEB86659FD93))


def common_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many documents share, sorted, each with the logarithm of its count.

    A task reports what it meets more than twice in ``COUNTED`` shingles;
    what occurs often overall occurs so in some task.  The least common
    ones are left out until ``COMMON`` remain at most.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [np.empty(0, np.uint64)], 0
        for batch in _ended(batches):
            for text in batch[0] if batch else []:
                waiting.append(shingles(text.as_py(), size))
                held += len(waiting[-1])
            if held > COUNTED or not batch:
                found, n = np.unique(np.concatenate(waiting), return_counts=True)
                waiting, held = waiting[:1], 0
                yield pa.RecordBatch.from_arrays([pa.array(found[n > 2].view(np.int64)), pa.array(n[n > 2])], names=["shingle", "n"])

    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.log2(F.sum("n")).cast("int").alias("level")).checkpoint()
    least, total = 64, 0
    for level, n in sorted(counts.groupBy("level").count().collect(), reverse=True):
        total += n
        if total > COMMON:
            break
        least = level
    found = counts.where(F.col("level") >= least).toArrow().sort_by("shingle")
    order = np.argsort(found["shingle"].to_numpy().view(np.uint64))
    return found["shingle"].to_numpy().view(np.uint64)[order], found["level"].to_numpy()[order]


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _outline(own: np.ndarray, parts: int) -> bytes:
    """How many shingles lie in each of ``parts`` (a power of two) equal parts of their range, modulo 256."""
    return np.bincount((own >> np.uint64(65 - parts.bit_length())).astype(np.int64), minlength=parts).astype(np.uint8).tobytes()


def describe(text: Column, common: tuple[np.ndarray, np.ndarray], percent: int, size: int) -> Column:
    """struct of the set's size n, its name ``node`` (a hash), its outlines, and its rarest shingles.

    Sets that are ``percent`` alike share one of these at least: all but
    ``percent`` of each set, and one more, in an order that is the same for all.
    The outline counts the shingles in each of 64 parts of their range, modulo 256; a set of
    ``LONG`` or more has another of ``FINE`` parts.
    """
    shared, levels = common

    @F.arrow_udf("struct<n: long, node: long, outline: binary, fine: binary, rarest: array<long>>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from xxhash import xxh64_intdigest

        for texts in batches:
            ns, nodes, outlines, fine, rarest = [], [], [], [], []
            for text in texts:
                own = shingles(text.as_py(), size)
                n = len(own)
                ns.append(n)
                nodes.append(xxh64_intdigest(own.tobytes()))
                outlines.append(_outline(own, 64))
                fine.append(_outline(own, FINE) if n >= LONG else None)
                if len(shared) and n:
                    at = np.minimum(np.searchsorted(shared, own), len(shared) - 1)
                    own = own[np.argsort(np.where(shared[at] == own, levels[at], 0), kind="stable")]
                rarest.append(own[:n - (percent * n + 99) // 100 + 1 if n else 0].view(np.int64))
            yield pa.StructArray.from_arrays(
                [pa.array(ns, pa.int64()), pa.array(np.array(nodes, np.uint64).view(np.int64)), pa.array(outlines, pa.binary()),
                 pa.array(fine, pa.binary()), pa.array(rarest, pa.list_(pa.int64()))], ["n", "node", "outline", "fine", "rarest"])

    return of(text)


def _regions(described: DataFrame) -> DataFrame:
    """(pivot, node, n): a set belongs to the first set of each run of sets that have one of its rarest shingles."""
    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, pivot, size = None, 0, 0
        for batch in batches:
            if batch.num_rows:
                shingle, node, n = (c.to_numpy() for c in batch.columns)
                new = np.concatenate([[shingle[0] != last], shingle[1:] != shingle[:-1]])
                run = np.cumsum(new)
                pivots = np.concatenate([[pivot], node[new]])[run]
                sizes = np.concatenate([[size], n[new]])[run]
                last, pivot, size = shingle[-1], pivots[-1], sizes[-1]
                apart = pivots != node
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (
                    (pivots[apart], pivots[apart]), (node[apart], pivots[apart]), (n[apart], sizes[apart]))], names=["pivot", "node", "n"])

    rows = described.where("n > 0").select(F.explode("rarest").alias("shingle"), "node", "n")
    return rows.repartition("shingle").sortWithinPartitions("shingle", "node").mapInArrow(lead, "pivot long, node long, n long").distinct()


def part_by_outline(outlines: np.ndarray, sizes: np.ndarray, percent: int, least: int = 0) -> np.ndarray:
    """Label sets so that like ones share a label, from their outlines alone.

    Two sets differ in at least as many shingles as their outlines do, and
    like sets of n and m shingles differ in a share of n + m at most.  Sets
    under ``least`` shingles have no outline; they are compared by size.
    """
    labels, share = np.arange(len(sizes)), (100 - percent) / (100 + percent)
    left = np.arange(len(sizes))
    while len(left):
        label, reached, left = left[0], [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            apart = outlines[left] - outlines[at]
            differ = np.where(np.minimum(sizes[left], sizes[at]) < least, abs(sizes[left] - sizes[at]),
                              np.minimum(apart, -apart).sum(axis=1, dtype=np.int64))
            near = differ <= share * (sizes[left] + sizes[at]) + 1e-9
            labels[left[near]] = label
            reached += left[near].tolist()
            left = left[~near]
    return labels


def _part_regions(regions: DataFrame, percent: int, parts: int = 64, least: int = 0) -> DataFrame:
    """Part each region into sets that may be alike; sets left alone are dropped.

    Takes (pivot, node, n, outline), with outlines of ``parts`` parts for sets of ``least`` shingles or more.
    """
    most = PARTED * 8 // math.isqrt(parts)  # the work grows with the parts and the square of the rows

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, whole = [np.empty(0, np.int64)] * 3 + [np.empty((0, parts), np.uint8)], None
        for batch in _ended(batches):
            out = [np.empty((3, 0), np.int64)]
            if batch:
                outlines = np.frombuffer(b"".join(o or bytes(parts) for o in batch["outline"].to_pylist()), np.uint8).reshape(-1, parts)
                held = [np.concatenate(c) for c in zip(held, [*(batch[c].to_numpy() for c in ("pivot", "node", "n")), outlines])]
            starts = np.flatnonzero(np.diff(held[0], prepend=held[0][:1] - 1)) if len(held[0]) else np.empty(0, np.int64)
            ends = [*starts[1:].tolist(), len(held[0])][:len(starts)]
            done = 0
            for a, b in zip(starts.tolist(), ends):
                pivot, node, n, outline = (c[a:b] for c in held)
                if pivot[0] == whole or b - a > most:
                    whole = pivot[0]
                    out.append(np.stack([pivot, node, n]))
                elif b < len(held[0]) or not batch:
                    order = np.argsort(node)
                    labels = part_by_outline(outline[order], n[order], percent, least)
                    many = np.bincount(labels, minlength=len(labels))[labels] > 1
                    out.append(np.stack([node[order][labels], node[order], n[order]])[:, many])
                else:
                    break
                done = b
            held = [c[done:] for c in held]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out, axis=1)], names=["pivot", "node", "n"])

    return regions.repartition("pivot").sortWithinPartitions("pivot").select("pivot", "node", "n", "outline").mapInArrow(
        part, "pivot long, node long, n long").distinct()


def join_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Label sets so that those linked by steps of ``percent`` likeness share the smallest index among them.

    The smallest set left is the pivot; its distance to the others of
    fitting size is computed.  Those linked to it are one group, so of them
    only those stay that, by the triangle inequality, may be near a set
    outside.  The rest is joined in the same way.
    """
    labels, reach = np.arange(len(sets)), 1 - percent / 100
    active = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(s) for s in sets])
    _, items = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    parts = [items[e - n:e] for e, n in zip(ends.tolist(), sizes.tolist())]
    marked = np.zeros(len(items), bool)
    while len(active) > 1:
        pivot, rest = active[0], active[1:]
        n = sizes[pivot]
        window = rest[:np.searchsorted(sizes[rest], 100 * n // percent, side="right")]
        apart = 1 - n / sizes[rest]  # at least so far, by size alone
        linked = np.zeros(len(rest), bool)
        if len(window):
            marked[parts[pivot]] = True
            both = np.add.reduceat(marked[np.concatenate([parts[i] for i in window])], np.cumsum(sizes[window]) - sizes[window], dtype=np.int64)
            marked[parts[pivot]] = False
            either = n + sizes[window] - both
            linked[:len(window)] = 100 * both >= percent * either
            apart[:len(window)] = 1 - both / either
            if linked.any():
                labels = merge(labels, rest[linked], np.full(linked.sum(), pivot))
        outside = apart[~linked].min(initial=2)
        active = rest[~linked | (apart + reach >= outside - 1e-9)] if outside < 2 else rest[:0]
    return labels


def _join_regions(rows: DataFrame, percent: int, size: int) -> DataFrame:
    """Links (a, b) that join the like sets of each region; ``rows`` are (region, node, text), no region too large for a task."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, nodes, sets = None, [], []
        for batch in _ended(batches):
            columns = (batch["region"].to_pylist(), batch["node"].to_pylist(), batch["text"]) if batch else ([None], [0], [None])
            found = []
            for own, node, text in zip(*columns):
                if own != region:
                    if len(sets) > 1:
                        found += [(nodes[i], nodes[l]) for i, l in enumerate(join_sets(sets, percent).tolist()) if i != l]
                    region, nodes, sets = own, [], []
                if text is not None:
                    nodes.append(node)
                    sets.append(shingles(text.as_py(), size))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*found)) or ([], [])], names=["a", "b"])

    return rows.select("region", "node", "text").repartition("region").sortWithinPartitions("region").mapInArrow(join, "a long, b long")


def _settle(crowds: DataFrame, texts: DataFrame, percent: int, size: int) -> tuple[DataFrame, DataFrame]:
    """Compare each set of a crowded region with its pivot: the links, and the sets that must be joined further.

    As in :func:`join_sets`, but spread over tasks, one pivot at a time.
    """
    @F.arrow_udf("long")
    def shared(own: pa.Array, pivots: pa.Array) -> pa.Array:
        last, held, out = None, None, []
        for text, pivot in zip(own.to_pylist(), pivots.to_pylist()):
            if pivot != last or held is None:
                last, held = pivot, shingles(pivot, size)
            out.append(len(np.intersect1d(shingles(text, size), held, assume_unique=True)))
        return pa.array(out, pa.int64())

    sizes = crowds.where("pivot = node").select("pivot", F.col("n").alias("pivot_n"))
    pivots = texts.select(F.col("node").alias("pivot"), F.col("text").alias("pivot_text"))
    both = F.col("both")
    measured = (
        crowds.where("pivot != node").join(texts, "node").join(sizes.join(pivots, "pivot"), "pivot")
        .select("pivot", "node", "n", "pivot_n", shared("text", "pivot_text").alias("both"))
        .select("pivot", "node", "n", (100 * both >= percent * (F.col("n") + F.col("pivot_n") - both)).alias("linked"),
                (1 - both / (F.col("n") + F.col("pivot_n") - both)).alias("apart"))
        .checkpoint()
    )
    outside = measured.where("not linked").groupBy("pivot").agg(F.min("apart").alias("outside"), F.min("node").alias("next"))
    near = F.col("apart") + (1 - percent / 100) >= F.col("outside") - 1e-9
    left = measured.join(outside, "pivot").where(~F.col("linked") | near).select(F.col("next").alias("pivot"), "node", "n").distinct().checkpoint()
    return measured.where("linked").select(F.col("node").alias("a"), F.col("pivot").alias("b")), left


def like_sets(docs: DataFrame, percent: int = 85, size: int = 4, crowd: int = 4_000_000, rounds: int = 8) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are linked by a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: its key columns, doc_id, n_shingles and
    component_id, the smallest doc_id of the group (null if no member has an
    id).  Words are runs of anything but ASCII white space, A-Z in lower
    case.  Null and blank texts have no shingles and are linked with nothing.

    Equal sets are joined first.  Unrelated texts are all at distance 1, so
    no pivot parts them; sets therefore meet in a region only if they share
    one of their rarest shingles, which like sets always do, and have like
    outlines.  The region's first set is its pivot.  Regions of up to ``crowd`` shingles are joined
    in one task each.  Larger ones are first compared with their pivot in
    many tasks, and go on without all that the pivot settles, for ``rounds``
    at most; what is still crowded then is cut into pieces, of which each
    pair shares a task.  No pair is lost, and a group yields links from each
    set to one other, never all pairs.
    """
    checkpoint_dir(docs.sparkSession)
    bound_batches(docs.sparkSession)
    common = common_shingles(docs, size)
    marked = docs.select(*row_key("doc_id", "text"), "doc_id", describe(F.col("text"), common, percent, size).alias("d")).select(
        *ROW_KEY, "doc_id", "d.*").checkpoint()
    outlines = marked.where("n > 0").select("node", "outline").dropDuplicates(["node"])
    regions = _part_regions(_regions(marked).join(outlines, "node"), percent).checkpoint()
    fine = marked.where(F.col("n") >= LONG).select("node", F.col("fine").alias("outline")).dropDuplicates(["node"])
    regions = _part_regions(regions.join(fine, "node", "left"), percent, FINE, LONG).checkpoint()
    wanted = marked.join(regions.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        F.min(F.struct(*ROW_KEY)).alias("key")).select("node", "key.*").checkpoint()
    texts = likely(docs.select(*row_key("doc_id", "text"), "text"), wanted).dropDuplicates(list(ROW_KEY)).join(
        wanted, list(ROW_KEY)).select("node", "text").checkpoint()

    links = []
    for number in range(rounds + 1):
        weights = regions.groupBy("pivot").agg(F.ceil(F.sum("n") / crowd).cast("int").alias("pieces"))
        crowds = regions.join(weights.where("pieces > 1"), "pivot").checkpoint()
        small = regions.join(weights.where("pieces = 1"), "pivot")
        links.append(_join_regions(small.select("node", F.col("pivot").alias("region")).join(texts, "node"), percent, size))
        if crowds.isEmpty():
            break
        if number < rounds:
            found, regions = _settle(crowds.drop("pieces"), texts, percent, size)
            links.append(found)
        else:
            own = F.pmod(F.xxhash64("node"), F.col("pieces"))
            pairs = crowds.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).select(
                "node", F.xxhash64("pivot", F.least("own", "other"), F.greatest("own", "other")).alias("region"))
            links.append(_join_regions(pairs.join(texts, "node"), percent, size))
    edges = links[0]
    for more in links[1:]:
        edges = edges.union(more)

    roots = connected(edges, "a", "b")
    sets = marked.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
    grouped = sets.join(roots, "node", "left").select("node", "least", F.coalesce("root", "node").alias("near")).checkpoint()
    members = grouped.drop("least").join(grouped.groupBy("near").agg(F.min("least").alias("component_id")), "near").select("node", "component_id").checkpoint()
    return marked.join(members, "node", "left").select(
        *ROW_KEY, "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
