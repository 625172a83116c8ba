"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwag.llm.rows import ROW_KEY, row_key, with_key
from tailwag.operators.positions import with_row_index
from tailwag.session import checkpoint_dir

#: White space between words.
GAP = r"[\x20\x09-\x0D]+"


def shared_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; no target exceeds ``most`` times its size, and the excess is shared again."""
    targets, open_ = [0.0] * len(sizes), {i for i, s in enumerate(sizes) if s}
    while open_:
        left = total - sum(t for i, t in enumerate(targets) if i not in open_)
        weight = sum(weights[i] for i in open_)
        share = {i: left * weights[i] / weight for i in open_}
        over = {i for i in open_ if share[i] > most * sizes[i]}
        for i in over or open_:
            targets[i] = most * sizes[i] if over else share[i]
        open_ = open_ - over if over else set()
    return targets


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
             seed: int = 7) -> DataFrame:
    """How many copies of each document a mix takes so that its sources meet their targets.

    Sizes are words.  Sources, in code-point order with null last, get the
    ``weights`` in turn and share ``share`` times the size of all documents;
    see :func:`shared_targets` for the limit ``most``.

    A document of a source is expected target / size times.  With the
    source's documents in order of size, the running sum of expected copies
    plus one random offset per source is cut at the whole numbers: a document
    is taken once for each it crosses, hence at most ``most`` times, rounded
    up.  Ordering by size keeps the words taken within one document's size
    of the target.  The same rows and seed always give the same mix.

    Returns one row per input row: the row's key columns, doc_id, source,
    size, source_size, target and copies.  Null texts have size 0.  Only one
    row per source reaches Spark's driver.
    """
    checkpoint_dir(docs.sparkSession)
    trimmed = F.regexp_replace("text", rf"^{GAP}|{GAP}$", "")
    sized = docs.select(
        *row_key("doc_id", "source", "text"), F.col("doc_id"), F.col("source").cast("string").alias("source"),
        F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, GAP))).otherwise(0).cast("long").alias("size"))
    placed = with_row_index(sized, [F.col("source").asc_nulls_last(), F.col("size"), *map(F.col, ROW_KEY)], "place")

    sources = sorted(placed.groupBy("source").agg(F.sum("size"), F.min("place")).collect(),
                     key=lambda r: (r[0] is None, (r[0] or "").encode()))
    sizes = [r[1] for r in sources]
    targets = shared_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), most)
    per_source = docs.sparkSession.createDataFrame(
        [(r[0], r[1], r[2], t) for r, t in zip(sources, targets)],
        "_source string, source_size long, first long, target double")

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    before = F.col("place") - F.col("first")
    crossed = F.floor((before + 1) * rate + offset) - F.floor(before * rate + offset)
    return (
        placed.join(F.broadcast(per_source), F.col("source").eqNullSafe(F.col("_source")))
        .select(*ROW_KEY, "doc_id", "source", "size", "source_size", "target",
                F.least(crossed, F.ceil(F.lit(most))).cast("long").alias("copies"))
    )


def mix(docs: DataFrame, **plan) -> DataFrame:
    """The documents of the mix, each as often as :func:`plan_mix` takes it; the columns stay as they are.

    Of rows that agree in doc_id, source and text, one is repeated for all.
    """
    taken = plan_mix(docs, **plan).groupBy(*ROW_KEY).agg(F.sum("copies").cast("int").alias("_copies"))
    return (
        with_key(docs, row_key("doc_id", "source", "text"))
        .join(taken.where("_copies > 0"), list(ROW_KEY)).dropDuplicates(ROW_KEY)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select("row.*")
    )
