"""Shuffling documents into shards in two passes, with Spark's own functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailwag.llm.rows import ROW_KEY, row_key, with_key
from tailwag.session import checkpoint_dir


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard whose seeded hash with ``key`` is highest.

    Every shard is equally likely, and one more shard takes keys from all
    others but moves none between them.
    """
    draws = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                        lambda s: F.struct(F.xxhash64(key, s, F.lit(seed)).alias("draw"), s.alias("shard")))
    return F.array_max(draws)["shard"]


def size_of(text: Column) -> Column:
    """UTF-8 bytes of the text (none if null) and 16 for the rest of the row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long")


def plan_shards(docs: DataFrame, shards: int = 40, seed: int = 11, bucket_bytes: int = 64 << 20,
                bucket_rows: int = 200_000) -> DataFrame:
    """Give every row a shard, fixed by doc_id, and a slot in the shard's random order, gapless from 0.

    First pass: seeded hashes scatter the rows over the shards, and within
    a shard over so many buckets that each holds about ``bucket_bytes`` and
    ``bucket_rows`` at most, also where one doc_id fills most of a shard.
    Second pass: each bucket is shuffled in memory (``shuffle`` is a
    Fisher-Yates shuffle), and the buckets of a shard follow one another.

    Only narrow rows are scattered, and rows of one doc_id over all buckets
    of their shard.  Returns one row per input row: the row's key columns,
    doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, shard,
    grown_shard (with one more shard), bucket and slot.  Null texts count
    as empty; rows without a doc_id share a shard.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        *row_key("doc_id", "text"), "doc_id", size_of(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        shard_of(F.col("doc_id"), shards, seed).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1, seed).alias("grown_shard")).checkpoint()
    filling = {shard: max(size // bucket_bytes, n // bucket_rows) + 1
               for shard, size, n in rows.groupBy("shard").agg(F.sum("size"), F.count("*")).collect()}
    buckets = F.element_at(F.array(*(F.lit(filling.get(s, 1)) for s in range(shards))), F.col("shard") + 1)
    scattered = rows.withColumn(
        "bucket", F.pmod(F.xxhash64(*ROW_KEY, F.monotonically_increasing_id(), F.lit(seed)), buckets).cast("int"))
    filled = (
        scattered.groupBy("shard", "bucket")
        .agg(F.sort_array(F.collect_list(F.struct(*(c for c in rows.columns if c != "shard")))).alias("rows"))
        .withColumn("rows", F.shuffle("rows", seed))
    )
    before = F.sum("n").over(Window.partitionBy("_shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = (
        scattered.groupBy(F.col("shard").alias("_shard"), F.col("bucket").alias("_bucket")).agg(F.count("*").alias("n"))
        .select("_shard", "_bucket", F.coalesce(before, F.lit(0)).alias("first"))
    )
    return (
        filled.join(starts, (F.col("shard") == F.col("_shard")) & (F.col("bucket") == F.col("_bucket")))
        .select("shard", "bucket", "first", F.posexplode("rows"))
        .select("col.*", "shard", "bucket", (F.col("first") + F.col("pos")).alias("slot"))
    )


def write_shards(docs: DataFrame, path: str, **plan) -> None:
    """Write the documents as Parquet (slot, row), one folder per shard, each bucket's rows in one file in slot order.

    ``path`` must not exist yet.  Rows that agree in doc_id and text are
    written once for each of their slots.  The slots are fixed before any
    text moves, so a lost executor changes none.
    """
    places = plan_shards(docs, **plan).select(*ROW_KEY, "shard", "bucket", "slot").checkpoint()
    texts = with_key(docs, row_key("doc_id", "text")).dropDuplicates(ROW_KEY)
    (
        texts.join(places, list(ROW_KEY)).repartition("shard", "bucket").sortWithinPartitions("shard", "slot")
        .select("shard", "slot", "row").write.partitionBy("shard").parquet(path, compression="zstd")
    )


def read_shards(spark: SparkSession, path: str, documents: T.StructType) -> DataFrame:
    """What :func:`write_shards` wrote: slot, row (with the columns of ``documents``) and shard."""
    schema = T.StructType([T.StructField("slot", T.LongType()), T.StructField("row", documents), T.StructField("shard", T.IntegerType())])
    return spark.read.schema(schema).parquet(path)
