"""Loading the exported tables for a job: declared schema, one row per key.

Raw exports may repeat a row; the copies are identical, so a row filter
commutes with removing them.  Filters are therefore applied before the
de-duplication aggregate, where they reach the Parquet scan.  A folder of
curated tables (written by the ingest jobs, marked with ``_DISTINCT``) is
already distinct by key and is read without that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwag.operators.bookings import distinct_by_key
from tailwag.schemas import KEYS
from tailwag.sources.tables import read_table

DISTINCT_MARKER = "_DISTINCT"
_REPEATING = ("bookings", "reviews", "gps_traces")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_curated(spark: SparkSession, tables_dir: str) -> bool:
    return path_exists(spark, f"{tables_dir.rstrip('/')}/{DISTINCT_MARKER}")


def raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def table(spark: SparkSession, tables_dir: str, name: str, where=None) -> DataFrame:
    """The table, optionally filtered, with repeated copies of a key removed."""
    df = read_table(spark, tables_dir, name)
    if where is not None:
        df = df.where(where)
    if name in _REPEATING and not is_curated(spark, tables_dir):
        return distinct_by_key(df, KEYS[name])
    return df


def bookings(spark, tables_dir, completed_only: bool = False, where=None):
    if not completed_only:
        return table(spark, tables_dir, "bookings", where)
    # The status is the same in every row that is left, so it needn't go through de-duplication.
    done = read_table(spark, tables_dir, "bookings").where(F.col("status") == "completed")
    if where is not None:
        done = done.where(where)
    slim = done.drop("status")
    if not is_curated(spark, tables_dir):
        slim = distinct_by_key(slim, KEYS["bookings"])
    return slim.withColumn("status", F.lit("completed")).select(*done.columns)


def completed(spark, tables_dir, where=None):
    """Completed bookings, optionally filtered, one row per booking (the filters reach the scan)."""
    return bookings(spark, tables_dir, completed_only=True, where=where)


def reviews(spark, tables_dir):
    return table(spark, tables_dir, "reviews")


def owners(spark, tables_dir):
    return table(spark, tables_dir, "owners")


def walkers(spark, tables_dir):
    return table(spark, tables_dir, "walkers")


def pets(spark, tables_dir):
    return table(spark, tables_dir, "pets")


def services(spark, tables_dir):
    return table(spark, tables_dir, "services")


def five_tables(spark, tables_dir):
    return (bookings(spark, tables_dir), reviews(spark, tables_dir), owners(spark, tables_dir),
            walkers(spark, tables_dir), pets(spark, tables_dir))
