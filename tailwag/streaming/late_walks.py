"""Alerts for walks that show no location ping soon after their scheduled start."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwag.operators.bookings import trackable_walks
from tailwag.streaming.bookings import keep_state_on_disk


ALERTS = "booking_id string, walker_id string, scheduled_at timestamp_ntz, due_at timestamp_ntz"


def _instant(time: Column) -> Column:
    """A zone-less time as if it were UTC, whatever the session's zone: watermarks need instants."""
    seconds = F.date_diff(time, F.lit("1970-01-01").cast("date")).cast("long") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60
    return F.timestamp_micros(seconds * 1_000_000 + (F.date_part(F.lit("second"), time) * 1_000_000).cast("long"))


def late_walks(bookings: DataFrame, pings: DataFrame, wait_min: int = 10, since: str = "2024-11-27", late_by: str = "1 hour") -> DataFrame:
    """Walks without a ping from ``scheduled_at`` to ``wait_min`` minutes later, from streams of bookings and pings.

    Rows may arrive up to ``late_by`` behind the latest time seen in their
    stream.  A walk is reported once, when both streams have passed its
    wait by that much.  Then it leaves the state, and so do its copies and
    pings.  Walks before ``since`` are left out: their traces are not kept.
    """
    start = F.lit(since).cast("timestamp_ntz")
    walks = (
        trackable_walks(bookings).where(F.col("scheduled_at") >= start)
        .select("booking_id", "walker_id", "scheduled_at", _instant(F.col("scheduled_at")).alias("starts"))
        .withWatermark("starts", late_by).dropDuplicatesWithinWatermark(["booking_id"])
    )
    seen = (
        pings.where(F.col("recorded_at") >= start)
        .select(F.col("booking_id").alias("pinged"), _instant(F.col("recorded_at")).alias("pinged_at"))
        .withWatermark("pinged_at", late_by)
    )
    wait = F.expr(f"interval {int(wait_min)} minutes")
    in_time = ((F.col("booking_id") == F.col("pinged")) & (F.col("pinged_at") >= F.col("starts"))
               & (F.col("pinged_at") <= F.col("starts") + wait))
    return (
        walks.join(seen, in_time, "left_outer").where("pinged is null")
        .select("booking_id", "walker_id", "scheduled_at", (F.col("scheduled_at") + wait).alias("due_at"))
    )


def late_walk_alerts_stream(spark: SparkSession, bookings: DataFrame, pings: DataFrame, result_path: str, checkpoint: str,
                            available_now: bool = True, **rule):
    """Append each late walk to the table at ``result_path``; a restart neither loses nor repeats alerts."""
    keep_state_on_disk(spark)
    writer = (late_walks(bookings, pings, **rule).writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start(result_path)
    if available_now:
        query.awaitTermination()
    return query


def reported(spark: SparkSession, result_path: str) -> DataFrame:
    """The alerts of all finished batches."""
    return spark.read.schema(ALERTS).parquet(result_path)
