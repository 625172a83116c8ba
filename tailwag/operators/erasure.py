"""Removing clients from every table that knows them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def erase_clients(tables: dict[str, DataFrame], requests: DataFrame) -> dict[str, DataFrame]:
    """Mark what goes when the clients in ``requests`` (user_id) are erased.

    Takes owners, pets, bookings, reviews and gps_traces.  Each comes back
    with two more columns: ``erased`` for the rows of these clients, their
    pets, visits, reviews and traces, and ``changed`` for bookings of other
    clients that named an erased pet and now name none.  Every row stays one
    row, copies included.
    """
    def marked(table: str | DataFrame, column: str, ids: DataFrame, flag: str = "erased") -> DataFrame:
        gone = ids.select(F.col(ids.columns[0]).alias("_id")).distinct().withColumn("_gone", F.lit(True))
        df = tables[table] if isinstance(table, str) else table
        return df.join(gone, F.col(column) == F.col("_id"), "left").withColumn(flag, F.coalesce("_gone", F.lit(False))).drop("_id", "_gone")

    unchanged = F.lit(False).alias("changed")
    pets, bookings = marked("pets", "owner_id", requests), marked("bookings", "client_id", requests)
    visits = bookings.where("erased").select("booking_id")
    names_erased = marked(bookings, "pet_id", pets.where("erased").select("pet_id"), "_named").withColumn("changed", F.col("_named") & ~F.col("erased"))
    reviews = marked(marked("reviews", "client_id", requests, "_own"), "booking_id", visits, "_visit")
    return {
        "owners": marked("owners", "user_id", requests).select("*", unchanged),
        "pets": pets.select("*", unchanged),
        "bookings": names_erased.withColumn("pet_id", F.when(~F.col("changed"), F.col("pet_id"))).drop("_named"),
        "reviews": reviews.withColumn("erased", F.col("_own") | F.col("_visit")).drop("_own", "_visit").select("*", unchanged),
        "gps_traces": marked("gps_traces", "booking_id", visits).select("*", unchanged),
    }
