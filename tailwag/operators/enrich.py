"""Enrichment joins and per-row labels: service catalog, party names, labels, time features.

The service catalog has one row per service (four), so it is always
broadcast.  Other dimension joins are left to the planner, whose broadcast
threshold checks their size at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailwag import config
from tailwag.functions.calendar import with_calendar, with_time_features, year_month
from tailwag.functions.labels import clock_label, day_label, first_name_ws, sentiment_from_rating


def with_service_catalog(df: DataFrame, services: DataFrame, key: str = "service_type") -> DataFrame:
    """Add base_price and duration_min by exact service_type (null when none matches)."""
    catalog = services.select(F.col("service_type").alias("_svc"), "base_price", "duration_min")
    return (df.join(F.broadcast(catalog), F.col(key) == F.col("_svc"), "left").drop("_svc"))


def price_requests_with_catalog(requests: DataFrame, services: DataFrame) -> DataFrame:
    filled = requests.select(
        "request_id", F.coalesce("service_type", F.lit(config.DEFAULT_SERVICE)).alias("service_type"))
    return with_service_catalog(filled, services).select(
        "request_id", "service_type", "base_price", "duration_min")


def owner_pet_coverage(owners: DataFrame, pets: DataFrame) -> DataFrame:
    per = pets.groupBy(F.col("owner_id").alias("user_id")).agg(F.count(F.lit(1)).alias("pet_count"))
    return (owners.select("user_id").join(per, "user_id", "left")
            .select("user_id", F.coalesce("pet_count", F.lit(0)).cast("bigint").alias("pet_count"))
            .withColumn("no_pets", F.col("pet_count") == 0)
            .withColumn("under_cap", F.col("pet_count") < 2))


def reviews_with_party_names(reviews, bookings, walkers, pets) -> DataFrame:
    w = walkers.select(F.col("user_id").alias("_wid"), first_name_ws(F.col("name")).alias("_first"))
    p = pets.select(F.col("pet_id").alias("_pid"), F.col("name").alias("_pet"))
    b = bookings.select(F.col("booking_id").alias("_bid"), F.col("pet_id").alias("_bpet"))
    r = reviews.select("review_id", "booking_id", "walker_id")
    return (
        r.join(w, F.col("walker_id") == F.col("_wid"), "left")
        .join(b, F.col("booking_id") == F.col("_bid"), "left")
        .join(p, F.col("_bpet") == F.col("_pid"), "left")
        .select(
            "review_id", "booking_id",
            F.coalesce("_first", F.lit("your walker")).alias("walker_first_name"),
            F.coalesce("_pet", F.lit("your dog")).alias("pet_name"),
        )
    )


def review_sentiment_labels(reviews: DataFrame) -> DataFrame:
    derived = sentiment_from_rating(F.col("rating"))
    return reviews.select(
        "review_id", "rating", "sentiment_label", derived.alias("derived_label"),
        (F.col("sentiment_label") == derived).alias("agrees"),
    )


def booking_display_labels(bookings: DataFrame, services: DataFrame) -> DataFrame:
    labels = services.select(F.col("service_type").alias("_svc"), F.col("label").alias("service_label"))
    return (
        bookings.join(F.broadcast(labels), F.col("service_type") == F.col("_svc"), "left")
        .select(
            "booking_id",
            day_label(F.col("day_of_week")).alias("day_label"),
            "service_label",
            clock_label(F.col("hour_of_day")).alias("clock_label"),
            year_month(F.col("scheduled_at")).alias("year_month"),
        )
    )


def booking_time_features(bookings: DataFrame) -> DataFrame:
    """Calendar parts, flags and cyclic encodings, all derived from scheduled_at."""
    cal = with_calendar(bookings.select("booking_id", "scheduled_at"))
    return with_time_features(cal).select(
        "booking_id", "date", "hour_of_day", "day_of_week", "month", "year",
        "is_weekend", "is_peak_hour", "is_morning", "is_evening",
        "hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos",
    )


def list_bookings(bookings: DataFrame, status: str | None = None, limit: int = 50) -> DataFrame:
    """The ``limit`` newest bookings (ties by booking_id), optionally of one exact status.

    A limit outside 1-500 is rejected: the result has no rows.  ``bookings``
    may hold repeated rows: the newest keys are found first, and only their
    rows are fetched and freed of copies.
    """
    cols = bookings.columns
    if not isinstance(limit, int) or limit < 1 or limit > 500:
        picked = bookings.where(F.lit(False))
    else:
        filtered = bookings.where(F.col("status") == F.lit(status)) if status else bookings
        key = ["scheduled_at", "booking_id"]
        newest = filtered.select(*key).distinct().orderBy(F.desc("scheduled_at"), "booking_id").limit(limit)
        picked = filtered.join(F.broadcast(newest), key, "left_semi").dropDuplicates(["booking_id"])
    # The picked rows are at most 500, so a window over them is small.
    order = Window.orderBy(F.col("scheduled_at").desc(), F.col("booking_id").asc())
    return picked.select(
        F.row_number().over(order).cast("int").alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("returned"),
        *cols,
    )
