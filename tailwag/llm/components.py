"""Connected components of an edge table, as DataFrame joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwag.session import checkpoint_dir


def _towards_smallest(pairs: DataFrame, keep_own: bool) -> DataFrame:
    """Link the neighbours ``v`` of every ``u`` to the smallest of them (or ``u`` itself, if smaller).

    The minima are checkpointed: Spark splits the rows of a hot ``u`` only if
    both sides of the join are read anew, not if they share a shuffle.
    """
    least = pairs.groupBy("u").agg(F.min("v").alias("least"))
    if keep_own:
        least = least.select("u", F.least("u", "least").alias("least"))
    return pairs.join(least.checkpoint(), "u")


def connected(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Map every node that has a smaller node in its component to the smallest one.

    Returns (node, root); roots and nodes without links have no row.  Null
    ends, loops and repeated edges are ignored.

    Every round links the larger neighbours of each node to its smallest
    neighbour, then each node to the smallest of its smaller neighbours.
    Components turn into stars in a number of rounds that grows with the
    logarithm of their size.  No node's neighbours are gathered in one
    place: minima are partial aggregates, and the joins can be split where
    one node has many links.  Each round ends in a reliable checkpoint, so a
    lost executor costs one round at most.
    """
    checkpoint_dir(edges.sparkSession)
    current = (
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
        .checkpoint()
    )

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()

    seen = state(current)
    while seen[0]:
        both = current.select(F.col("node").alias("u"), F.col("root").alias("v")).union(
            current.select(F.col("root").alias("u"), F.col("node").alias("v")))
        outer = (
            _towards_smallest(both, keep_own=True).where("v > u")
            .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        )
        inner = _towards_smallest(outer, keep_own=False)
        current = (
            inner.select(F.explode(F.array(
                F.struct(F.col("u").alias("node"), F.col("least").alias("root")),
                F.struct(F.col("v").alias("node"), F.col("least").alias("root")))).alias("e"))
            .select("e.*").where("node != root").distinct().checkpoint()
        )
        before, seen = seen, state(current)
        if seen == before:
            break
    return current
