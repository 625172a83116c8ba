"""Handing long texts to Python, and linking decisions made on narrow rows back to full rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_KEY = ("_row_id", "_row_hash")
#: Bits for each key that :func:`likely` looks for, and bits at most: 32 MB in each task.
KEY_BITS, MOST_BITS = 16, 1 << 28


def row_key(id_column: str, *columns: str) -> list[Column]:
    """Two columns that name a row by its id and a hash of its content.

    Works for null and repeated ids: rows share a key only if they agree in
    all of the columns (or collide in 64 bits under the same id).
    """
    return [
        F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))).alias(ROW_KEY[0]),
        F.xxhash64(*columns, *(F.col(c).isNull() for c in columns)).alias(ROW_KEY[1]),
    ]


def with_key(docs: DataFrame, key: list[Column]) -> DataFrame:
    """The rows, each whole in a column ``row`` so that no name can clash, with their key."""
    return docs.select(F.struct(*docs.columns).alias("row"), *key)


def without(docs: DataFrame, dropped: DataFrame, key: list[Column]) -> DataFrame:
    """``docs`` without the rows whose key is in ``dropped``; the columns stay as they are."""
    return with_key(docs, key).join(dropped, list(ROW_KEY), "left_anti").select("row.*")


def likely(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows whose key may be in ``wanted``: all that are, and about one in ``KEY_BITS`` of the others.

    The keys are broadcast as a bitmap of their hashes, so that few long
    rows are shuffled when the two tables are joined afterwards.
    """
    bits = min(MOST_BITS, KEY_BITS * wanted.count() + 1)
    place = F.pmod(F.xxhash64(*ROW_KEY), F.lit(bits))
    marks = wanted.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_marks"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_marks", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return keyed.join(F.broadcast(marks), (F.bitmap_bucket_number(place) == F.col("_bucket")) & (F.getbit(byte, at % 8) == 1), "left_semi")


def bound_batches(spark: SparkSession, size: str = "8m") -> None:
    """Make the session hand Python workers about ``size`` of data at once.

    The default of 64 MB is held several times over while a batch is
    copied, which is more than small executors have beside their heap.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
