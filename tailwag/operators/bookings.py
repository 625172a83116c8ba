"""Row-level views of bookings: distinct copies, completed bookings, trackable walks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key.  Rows sharing a key are identical copies, so any copy is the row.

    This is a hash aggregate on the key with map-side combining; keys are
    (near) unique, so no group is hot.
    """
    return df.dropDuplicates([key])


def completed_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings whose status is exactly 'completed'."""
    return bookings.where(F.col("status") == "completed")


def trackable_walks(bookings: DataFrame) -> DataFrame:
    """Completed walks, which carry a location trace, with their expected two-minute pings."""
    return (
        completed_bookings(bookings)
        .where(F.col("service_type").isin("walk_30", "walk_60"))
        .select(
            "booking_id", "walker_id", "service_type", "scheduled_at", "duration_min",
            F.floor(F.col("duration_min") / 2).cast("int").alias("expected_pings"),
        )
    )
