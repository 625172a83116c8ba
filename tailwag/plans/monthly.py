"""Curated bookings stored by calendar month, brought up to date by rewriting only the months that changed.

A month's rows lie in a folder of their own.  An update writes new folders
for the changed months and then, as its last step, a list of the folders
that hold from now on.  Readers always see a whole table, an update that
breaks off changes nothing, and the data of other months is never touched.
Folders that no list names any longer can be deleted once nobody reads them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailwag.functions.calendar import year_month
from tailwag.functions.numeric import half_up
from tailwag.plans.inputs import path_exists
from tailwag.schemas import BOOKINGS
from tailwag.sources.sinks import read_json_record, write_json_record
from tailwag.streaming.bookings import complete_versions


def month_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of each month (yyyy-MM) in the table at ``path``; none before the first update."""
    lists = complete_versions(spark, f"{path}/lists") if path_exists(spark, f"{path}/lists") else []
    return read_json_record(spark, max(lists)) if lists else {}


def read_bookings(spark: SparkSession, path: str, first: str = "0000-01", last: str = "9999-12") -> DataFrame:
    """The bookings of the months from ``first`` to ``last``; other months aren't opened."""
    folders = [folder for month, folder in month_folders(spark, path).items() if first <= month <= last]
    return spark.read.schema(BOOKINGS).parquet(*folders) if folders else spark.createDataFrame([], BOOKINGS)


def update_bookings(spark: SparkSession, path: str, delivered: DataFrame) -> list[str]:
    """Store the delivered bookings, one row per booking_id, in the table at ``path``; returns the months rewritten.

    A delivered booking replaces the stored one with its id, also if that
    lies in another month.  Stored bookings that aren't delivered stay.
    """
    month, row = year_month(F.col("scheduled_at")), F.struct(*BOOKINGS.names)
    new = delivered.select("booking_id", month.alias("month"), row.alias("new"))
    old = read_bookings(spark, path).select("booking_id", month.alias("old_month"), row.alias("old"))
    changed = new.join(old, "booking_id", "left").where(~F.col("new").eqNullSafe(F.col("old"))).checkpoint()
    touched = {r[0] for r in changed.select(F.explode(F.array("month", "old_month"))).distinct().collect() if r[0]}
    if not touched:
        return []

    folders = month_folders(spark, path)
    stored = [folders[m] for m in touched if m in folders]
    rows = changed.select("new.*")
    if stored:
        kept = spark.read.schema(BOOKINGS).parquet(*stored).join(changed.select("booking_id"), "booking_id", "left_anti")
        rows = rows.unionByName(kept)
    folder = f"{path}/months/{uuid.uuid4()}"
    # Eight tasks for each month, so that a busy month isn't written by one.
    (rows.withColumn("year_month", month).repartition("year_month", F.pmod(F.xxhash64("booking_id"), F.lit(8)))
     .write.partitionBy("year_month").parquet(folder))
    written = spark.read.schema(T.StructType([*BOOKINGS, T.StructField("year_month", T.StringType())])).parquet(folder)
    present = {r[0] for r in written.select("year_month").distinct().collect()}
    now = {m: f for m, f in folders.items() if m not in touched} | {m: f"{folder}/year_month={m}" for m in present}
    number = len(complete_versions(spark, f"{path}/lists")) if folders else 0
    write_json_record(spark, dict(sorted(now.items())), f"{path}/lists/{number:08d}-{uuid.uuid4()}")
    return sorted(touched)


def month_report(spark: SparkSession, path: str, rewritten: list[str]) -> DataFrame:
    """Bookings and completed revenue of each stored month, and whether it is one of those ``rewritten``."""
    revenue = F.coalesce(F.sum(F.when(F.col("status") == "completed", F.col("final_price"))), F.lit(0))
    return read_bookings(spark, path).groupBy(year_month(F.col("scheduled_at")).alias("year_month")).agg(
        F.count("*").alias("bookings"), half_up(revenue, 2).alias("revenue")).withColumn("rewritten", F.col("year_month").isin(rewritten))
