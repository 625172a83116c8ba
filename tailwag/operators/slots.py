"""Hourly slot counts, the dense date x hour grid, and the two historical priors.

The slot grid is bounded by the time span (days x 15 operating hours), not
by the number of bookings; the priors are bounded by 24 hours x 7 weekdays,
so they are broadcast wherever they are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailwag import config
from tailwag.functions.calendar import weekday
from tailwag.functions.numeric import exact_mean, to_double
from tailwag.operators.bookings import completed_bookings


def hourly_slot_counts(bookings: DataFrame) -> DataFrame:
    """Completed bookings per observed (date, hour), both recomputed from scheduled_at."""
    c = completed_bookings(bookings)
    t = F.col("scheduled_at")
    return c.groupBy(F.to_date(t).alias("date"), F.hour(t).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("booking_count"))


def dense_demand_slots(bookings: DataFrame) -> DataFrame:
    """Every date from the first to the last completed booking x hours 6-20; gaps are 0.

    Dates count as booked whatever the hour, also outside operating hours.
    The bookings are read once: each booked date also brings the dates
    without bookings that follow it, so the window orders dates only.
    """
    days = hourly_slot_counts(bookings).where(F.col("date").isNotNull()).groupBy("date").agg(
        F.map_from_entries(F.collect_list(F.struct("hour_of_day", "booking_count"))).alias("counts"))
    following = F.lead("date").over(Window.orderBy("date"))
    filled = days.withColumn("last", F.coalesce(F.date_sub(following, 1), "date")).select(
        F.explode(F.sequence("date", "last")).alias("date"), F.col("date").alias("booked"), "counts")
    hours = F.explode(F.sequence(F.lit(config.FIRST_HOUR), F.lit(config.LAST_HOUR)))
    count = F.when(F.col("date") == F.col("booked"), F.try_element_at("counts", F.col("hour_of_day")))
    return filled.withColumn("hour_of_day", hours).select("date", "hour_of_day", F.coalesce(count, F.lit(0)).cast("bigint").alias("booking_count"))


def demand_prior(slots: DataFrame) -> DataFrame:
    """Mean slot count per (hour, weekday), zero slots included."""
    return slots.groupBy("hour_of_day", weekday(F.col("date")).alias("day_of_week")).agg(
        F.avg(F.col("booking_count").cast("double")).alias("hist_avg_bookings"))


def surge_prior(bookings: DataFrame) -> DataFrame:
    """Mean surge of completed bookings per stored (hour, weekday), any hour."""
    c = completed_bookings(bookings)
    return c.groupBy("hour_of_day", "day_of_week").agg(
        to_double(exact_mean(F.col("surge_multiplier"))).alias("hist_avg_surge"))


def with_zip_hour_demand(completed: DataFrame) -> DataFrame:
    """Add ``zip_hour_demand`` to completed bookings: bookings sharing date, stored hour and zip.

    Counted with a partial aggregate and joined back on the slot key rather
    than a window.  All rows of a slot meet in one task; a slot is one zip in
    one hour, so it stays small.
    Both sides come from the same rows with no extra filter, so Spark reuses
    one exchange for them.  A null zip never matches and gives 1.
    """
    keyed = completed.withColumn("_d", F.to_date("scheduled_at"))
    counts = keyed.groupBy("_d", "hour_of_day", "zip").agg(F.count(F.lit(1)).alias("_n"))
    return (keyed.join(counts, ["_d", "hour_of_day", "zip"], "left")
            .withColumn("zip_hour_demand", F.coalesce("_n", F.lit(1)).cast("bigint"))
            .drop("_d", "_n"))


def zip_hour_demand(bookings: DataFrame) -> DataFrame:
    """Per completed booking: completed bookings sharing its date, stored hour and zip."""
    c = completed_bookings(bookings).select("booking_id", "zip", "hour_of_day", "scheduled_at")
    return with_zip_hour_demand(c).select("booking_id", "zip", "hour_of_day", "zip_hour_demand")
