"""Sinks: overwriting CSV/Parquet writes, one-record JSON metrics, priors.

Every sink replaces what a previous run wrote at the same path, and only
that: an existing target must be an earlier Spark output (it holds
``_SUCCESS``) or a saved model (it holds ``metadata``); anything else is
left alone and the write is refused.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tailwag.sources.tables import CSV_FORMAT, read_csv


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Refuse to replace a path that is not an earlier output of a Spark write or model save."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return
    jvm = spark.sparkContext._jvm
    ours = (fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))
            or fs.exists(jvm.org.apache.hadoop.fs.Path(p, "metadata")))
    if not ours:
        raise FileExistsError(f"{path} exists and is not an earlier output; not replacing it")


def write_csv(df: DataFrame, path: str, rows: DataFrame | None = None) -> bool:
    """Write a UTF-8 header CSV file set, replacing the previous one; ``read_csv`` returns every value as it was.

    Nothing is written when the table is empty; returns whether it wrote.
    ``rows`` are what ``df`` is made from, if these tell sooner whether it is empty.
    """
    if (df if rows is None else rows).isEmpty():
        return False
    check_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").options(**CSV_FORMAT, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path)
    return True


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a curated Parquet table, replacing the previous one."""
    check_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)


def save_prior(prior: DataFrame, path: str) -> None:
    """Persist a (hour_of_day, day_of_week, value) prior as a header CSV table."""
    check_replaceable(prior.sparkSession, path)
    prior.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def load_prior(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reload a saved prior with its declared schema."""
    return read_csv(spark, path, schema)


def write_json_record(spark: SparkSession, record: dict, path: str) -> None:
    """Write one JSON record (metrics of a training run), replacing the previous one."""
    text = json.dumps(record, sort_keys=False, default=float)
    check_replaceable(spark, path)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_json_record(spark: SparkSession, path: str) -> dict:
    rows = spark.read.text(path).collect()
    return json.loads(rows[0][0])


def save_model(spark: SparkSession, model, path: str) -> None:
    """Save a fitted pipeline, replacing an earlier saved model at ``path``."""
    check_replaceable(spark, path)
    model.write().overwrite().save(path)
