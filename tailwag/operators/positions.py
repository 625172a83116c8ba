"""Exact row positions in a total order, computed without a single-task window.

A global ``row_number()`` sends every row to one task.  Instead the rows
are range-partitioned on the order (sampled bounds keep partitions even,
and a unique tie-break lets a hot value be split across partitions),
sorted within each partition, and tagged with their partition number and
offset inside it.  The tagged rows are checkpointed to the session's
reliable checkpoint folder, which fixes the tags even if executors are
lost, and a per-partition count (one number per partition) turns the tags
into global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwag.session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def with_row_index(df: DataFrame, order: list[Column], name: str = "row_index", start: int = 0,
                   partitions: int | None = None) -> DataFrame:
    """Add ``name`` = position of each row in ``order`` (``start``-based, exact, distributed).

    ``order`` must be a total order (end it with a unique key) so that the
    positions do not depend on partitioning.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_rid"), 33)
    counts = {r[0]: r[1] for r in tagged.groupBy(part.alias("p")).count().collect()}
    offsets, total = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets] or [F.lit(0).cast("bigint")]),
                          (part + 1).cast("int"))
    position = offset + F.col("_rid").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(start)
    return tagged.withColumn(name, position.cast("bigint")).drop("_rid")
