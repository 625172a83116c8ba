"""Clients and walkers over time: monthly cohorts and double-booked walkers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailwag.operators.bookings import completed_bookings


def client_cohort_retention(bookings: DataFrame) -> DataFrame:
    """Per month of first completed booking and months since: clients still booking and what they spend.

    Bookings are first summed per client and month, so a busy client is a
    few rows from then on.  Months without activity are filled in up to the
    latest month of any client.
    """
    at = F.col("scheduled_at")
    monthly = completed_bookings(bookings).groupBy("client_id", (F.year(at) * 12 + F.month(at) - 1).alias("month")).agg(
        F.sum("final_price").alias("spent"))
    cohorts = (
        monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("client_id")))
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
        .agg(F.count("*").alias("active_clients"), F.sum("spent").alias("revenue"))
    )
    # From here on there is one row per pair of months.
    latest = F.max(F.col("cohort") + F.col("months_since")).over(Window.partitionBy())
    grid = (
        cohorts.withColumn("latest", latest).where("months_since = 0")
        .select("cohort", F.col("active_clients").alias("cohort_clients"),
                F.explode(F.sequence(F.lit(0), F.col("latest") - F.col("cohort"))).alias("months_since"))
    )
    active = F.coalesce("active_clients", F.lit(0))
    return grid.join(cohorts, ["cohort", "months_since"], "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        "months_since", "cohort_clients", active.alias("active_clients"),
        (active / F.col("cohort_clients") * 100).alias("retention_pct"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"))


def walker_schedule_conflicts(bookings: DataFrame) -> DataFrame:
    """Bookings that share time with others of the same walker, and with how many.

    Pairs are counted, never listed: among a walker's starts and ends in
    order of time, a booking meets all that start before it ends, but for
    those that end before it starts.  A busy walker's visits are cut at
    midnight and each day is counted on its own; two visits that meet on
    several days count on the day on which the later one starts.
    """
    taken = bookings.where("status != 'cancelled' and walker_id is not null and duration_min > 0").select(
        "booking_id", "walker_id", "scheduled_at",
        (F.col("scheduled_at") + F.make_dt_interval(mins=F.col("duration_min"))).alias("ends_at"))
    last_day = F.to_date(F.col("ends_at") - F.expr("interval 1 microsecond"))
    midnight = F.col("day").cast("timestamp_ntz")
    events = (
        taken.withColumn("day", F.explode(F.sequence(F.to_date("scheduled_at"), last_day)))
        .withColumn("new", F.col("scheduled_at") >= midnight)
        .withColumn("event", F.explode(F.array(
            F.struct(F.greatest("scheduled_at", midnight).alias("at"), F.lit(1).alias("starts")),
            F.struct(F.least("ends_at", F.date_add("day", 1).cast("timestamp_ntz")).alias("at"), F.lit(0).alias("starts")))))
        .select("*", "event.*")
    )
    # Visits that end at a moment come before those that start then: back-to-back visits don't meet.
    earlier = Window.partitionBy("walker_id", "day").orderBy("at", "starts").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    started, ended = so_far(F.col("starts")), so_far(1 - F.col("starts"))
    started_today = so_far(F.col("starts") * F.col("new").cast("int"))
    met = (F.when((F.col("starts") == 0) & F.col("new"), started).when(F.col("starts") == 0, started_today)
           .when(F.col("new"), -ended - 1).otherwise(0))
    return (
        events.withColumn("met", met).groupBy("booking_id", "walker_id", "scheduled_at", "ends_at")
        .agg(F.sum("met").alias("conflicts")).where("conflicts > 0")
    )
