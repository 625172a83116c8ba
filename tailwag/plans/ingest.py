"""Ingest jobs: curated tables (and rejects) written below the data set's job folder.

The curated folder holds ``<name>.parquet`` tables like an export folder,
plus a ``_DISTINCT`` marker, so every job can read it as its tables folder
and skip the de-duplication shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwag.operators import erasure
from tailwag.operators.stats import column_profile
from tailwag.plans import artifacts
from tailwag.plans.inputs import DISTINCT_MARKER, path_exists
from tailwag.sources import ingest as ig
from tailwag.sources.sinks import check_replaceable, write_parquet
from tailwag.schemas import TABLES
from tailwag.sources.tables import FORMAT_SETTING, read_checked_csv, read_table, table_path


def curated_dir(spark: SparkSession, tables_dir: str) -> str:
    return artifacts.path(spark, tables_dir, "curated")


def _mark(spark: SparkSession, tables_dir: str) -> None:
    marker = f"{curated_dir(spark, tables_dir)}/{DISTINCT_MARKER}"
    check_replaceable(spark, marker)
    spark.createDataFrame([("tables in this folder are distinct by key",)], "value string") \
        .coalesce(1).write.mode("overwrite").text(marker)


def _write(spark: SparkSession, tables_dir: str, name: str, df: DataFrame, mark: bool = True) -> str:
    out = table_path(curated_dir(spark, tables_dir), name)
    write_parquet(df, out)
    if mark:
        _mark(spark, tables_dir)
    return out


def ingest_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate bookings: declared schema, enumerations checked, copies removed; rejects kept apart."""
    valid, rejects = ig.curate_bookings(read_table(spark, tables_dir, "bookings"))
    out = _write(spark, tables_dir, "bookings", valid)
    write_parquet(rejects, artifacts.path(spark, tables_dir, "rejects", "bookings"))
    return spark.read.parquet(out)


def ingest_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate reviews: declared schema, rating and label domains checked, copies removed."""
    valid, rejects = ig.curate_reviews(read_table(spark, tables_dir, "reviews"))
    out = _write(spark, tables_dir, "reviews", valid)
    write_parquet(rejects, artifacts.path(spark, tables_dir, "rejects", "reviews"))
    return spark.read.parquet(out)


def ingest_gps_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate location pings: declared schema, copies removed; faulty pings kept apart with the failing field."""
    valid, rejects = ig.curate_gps_traces(read_table(spark, tables_dir, "gps_traces"))
    out = _write(spark, tables_dir, "gps_traces", valid)
    write_parquet(rejects, artifacts.path(spark, tables_dir, "rejects", "gps_traces"))
    return spark.read.parquet(out)


INGEST_GPS_TRACES_SQL = """SELECT DISTINCT * FROM gps_traces
WHERE COALESCE(lat BETWEEN -90 AND 90, TRUE) AND COALESCE(lng BETWEEN -180 AND 180, TRUE)
  AND COALESCE(speed_mph >= 0 AND NOT ISNAN(speed_mph), TRUE)
  AND COALESCE(heading_deg >= 0 AND heading_deg < 360, TRUE) AND ping_index >= 0"""


def ingest_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate owners, walkers, pets and services, and the request tables if exported; (table, rows, path) per table."""
    fmt = spark.conf.get(FORMAT_SETTING, "parquet")
    requests = [n for n in ("demand_requests", "price_requests") if path_exists(spark, table_path(tables_dir, n, fmt))]
    rows = []
    for name in ("owners", "walkers", "pets", "services", *requests):
        out = _write(spark, tables_dir, name, ig.curate_profile(read_table(spark, tables_dir, name), name), False)
        rows.append((name, spark.read.parquet(out).count(), out))
    _mark(spark, tables_dir)
    return spark.createDataFrame(rows, "table string, rows bigint, path string")


EXPORTED = ("bookings", "reviews", "gps_traces", "owners", "walkers", "pets")


def load_csv_exports(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Load the app's CSV exports into typed tables and profile every column of them.

    Reads ``<name>.csv`` of each table with its declared types and writes it
    to the data set's ``typed`` folder; lines that don't fit go to ``rejects``
    with the reason.  A quoted text may hold line breaks, so a file can't be
    split: export large tables as folders of several files.
    """
    profiles = []
    for name in EXPORTED:
        rows, rejects = read_checked_csv(spark, table_path(exports_dir, name, "csv"), TABLES[name])
        out = table_path(artifacts.path(spark, exports_dir, "typed"), name)
        write_parquet(rows, out)
        write_parquet(rejects, artifacts.path(spark, exports_dir, "rejects", f"{name}_csv"))
        profiles.append(column_profile(spark.read.schema(TABLES[name]).parquet(out), name))
    return reduce(DataFrame.union, profiles)


LOAD_CSV_EXPORTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, '{f.name}' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT("{f.name}") AS nulls,
       COUNT(DISTINCT "{f.name}") AS distinct_values,
       {f'CAST(COALESCE(SUM(LENGTH("{f.name}")), 0) AS BIGINT)' if f.dataType.simpleString() == "string" else "NULL"} AS text_chars FROM {name}"""
    for name in EXPORTED for f in TABLES[name])


def erase_clients(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    """Write the data set's tables without the clients in ``requests`` (user_id), and report what was removed.

    The tables go to the data set's ``erased`` folder, copies of rows
    included; the exports stay as they are.  Returns table_name,
    rows_before, rows_removed and rows_changed.
    """
    names = ("owners", "pets", "bookings", "reviews", "gps_traces")
    counts = []
    for name, rows in erasure.erase_clients({n: read_table(spark, tables_dir, n) for n in names}, requests).items():
        write_parquet(rows.where("not erased").drop("erased", "changed"), table_path(artifacts.path(spark, tables_dir, "erased"), name))
        counts.append(rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows_before"), F.count_if("erased").alias("rows_removed"),
                               F.count_if("changed").alias("rows_changed")))
    return reduce(DataFrame.union, counts)
