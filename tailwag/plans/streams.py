"""Streaming jobs over a data set's exported tables, run to the end of the available files.

A run continues where the last one stopped and takes in the files added
since.  If a file it has seen was replaced or removed, what it counted no
longer holds, and the stream starts afresh in a new folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tailwag.plans import artifacts
from tailwag.plans.inputs import path_exists
from tailwag.sources.sinks import read_json_record, write_json_record
from tailwag.sources.tables import table_path
from tailwag.streaming import bookings as sb
from tailwag.streaming import walks


def arriving(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The table's files, those to come included, as a stream."""
    files = artifacts.input_files(spark, tables_dir, table)
    in_folder = len(files) != 1 or not files[0][0].endswith(f"/{table}.parquet")
    return sb.export_stream(spark, *((table_path(tables_dir, table),) if in_folder else (tables_dir, f"{table}.parquet")), table=table)


def _follow(spark: SparkSession, tables_dir: str, name: str, job, table: str = "bookings", result=sb.current_result) -> DataFrame:
    folder = artifacts.path(spark, tables_dir, "streams", name)
    files = artifacts.input_files(spark, tables_dir, table)
    seen = read_json_record(spark, f"{folder}/seen") if path_exists(spark, f"{folder}/seen/_SUCCESS") else None
    run = seen["run"] if seen and all(f in files for f in seen["files"]) else str(uuid.uuid4())
    write_json_record(spark, {"run": run, "files": files}, f"{folder}/seen")

    job(spark, arriving(spark, tables_dir, table), f"{folder}/{run}/table", f"{folder}/{run}/checkpoint")
    return result(spark, f"{folder}/{run}/table")


def slot_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed-booking counts per date and hour, maintained from the bookings export stream."""
    return _follow(spark, tables_dir, "slot_counts", sb.slot_counts_stream)


def booking_summary_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key-figure row, maintained from the bookings export stream."""
    return _follow(spark, tables_dir, "booking_summary", sb.booking_summary_stream)


def walk_progress_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each walk's latest position and number of pings, maintained from the stream of location pings, for the live map."""
    return _follow(spark, tables_dir, "walk_progress", walks.walk_progress_stream, "gps_traces", walks.current_walks)


WALK_PROGRESS_SQL = """WITH t AS (
  SELECT booking_id, COUNT(DISTINCT ping_index) AS pings, MAX(recorded_at) AS last_ping_at FROM gps_traces GROUP BY 1),
l AS (SELECT booking_id, lat, lng FROM gps_traces WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
      QUALIFY ROW_NUMBER() OVER (PARTITION BY booking_id ORDER BY recorded_at DESC NULLS LAST, gps_id) = 1)
SELECT t.*, lat, lng FROM t LEFT JOIN l ON t.booking_id IS NOT DISTINCT FROM l.booking_id"""
