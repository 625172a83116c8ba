"""Walker profiles, performance, leaderboard and deterministic walker assignment.

Per-walker aggregates are computed before any join to the walkers table
(one agency walker holds a large share of bookings; map-side combining
absorbs it), and rankings over walkers use distributed positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwag.functions.labels import first_name_spaces
from tailwag.functions.numeric import half_up, to_double
from tailwag.operators.bookings import completed_bookings
from tailwag.operators.positions import with_row_index

PROFILE_COLUMNS = ("user_id", "name", "email", "zip", "rating", "total_walks")


def list_walkers(walkers: DataFrame) -> DataFrame:
    return walkers.select(*PROFILE_COLUMNS)


def get_walker(walkers: DataFrame, walker_id: str | None) -> DataFrame:
    """The walker whose user_id equals ``walker_id`` exactly; no rows for null or empty."""
    if not walker_id:
        return walkers.select(*PROFILE_COLUMNS).where(F.lit(False))
    return walkers.where(F.col("user_id") == F.lit(walker_id)).select(*PROFILE_COLUMNS)


def completed_per_walker(bookings: DataFrame) -> DataFrame:
    c = completed_bookings(bookings).where(F.col("walker_id").isNotNull())
    return c.groupBy("walker_id").agg(F.count(F.lit(1)).alias("walks"),
                                      F.sum("final_price").alias("revenue_exact"))


def walker_performance(bookings: DataFrame, walkers: DataFrame) -> DataFrame:
    per = completed_per_walker(bookings)
    prof = walkers.select(F.col("user_id").alias("walker_id"), "name", "rating")
    joined = per.join(prof, "walker_id", "inner").select(
        "walker_id", "name", "rating", "walks",
        half_up(F.col("revenue_exact"), 2).alias("revenue"),
        (F.col("rating") < 4.5).alias("low_rating"),
    )
    ranked = with_row_index(joined, [F.col("walks").asc(), F.col("walker_id").asc()], "rank_by_walks", 1)
    return ranked.withColumn("rank_by_walks", F.col("rank_by_walks").cast("int"))


def walker_total_walks(bookings: DataFrame, walkers: DataFrame) -> DataFrame:
    per = completed_per_walker(bookings).select(F.col("walker_id").alias("user_id"), "walks")
    return (walkers.select("user_id").join(per, "user_id", "left")
            .select("user_id", F.coalesce("walks", F.lit(0)).cast("bigint").alias("total_walks")))


def walker_leaderboard(walkers: DataFrame) -> DataFrame:
    leader = walkers.agg(F.max("total_walks")).first()[0]
    base = walkers.select(
        "user_id", first_name_spaces(F.col("name")).alias("first_name"), "total_walks", "rating")
    ranked = with_row_index(base, [F.col("total_walks").desc_nulls_last(), F.col("user_id").asc()],
                            "position", 1)
    lead = F.lit(leader).cast("double")
    return ranked.select(
        "user_id", "first_name", "total_walks", "rating",
        F.col("position").cast("int").alias("position"),
        (F.col("position") <= 3).alias("top_three"),
        F.when(lead > 0, F.col("total_walks").cast("double") / lead * F.lit(100.0)).alias("pct_of_leader"),
        F.coalesce(F.col("rating") >= 4.8, F.lit(False)).alias("high_rating"),
    )


def walker_review_scorecard(walkers: DataFrame, bookings: DataFrame, reviews: DataFrame) -> DataFrame:
    per = completed_per_walker(bookings).withColumnRenamed("walker_id", "user_id")
    rev = (reviews.where(F.col("walker_id").isNotNull())
           .groupBy(F.col("walker_id").alias("user_id"))
           .agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_review_rating")))
    return (
        walkers.select("user_id", F.col("rating").alias("profile_rating"))
        .join(per, "user_id", "left").join(rev, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("walks", F.lit(0)).cast("bigint").alias("walks"),
            F.coalesce(half_up(F.col("revenue_exact"), 2), F.lit(0.0)).alias("revenue"),
            F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
            to_double(F.col("avg_review_rating")).alias("avg_review_rating"),
            "profile_rating",
        )
    )


def assign_walkers(bookings: DataFrame, walkers: DataFrame) -> DataFrame:
    """Pick a walker per booking from the client's zip, or from all walkers.

    Walkers get a global position ordered by (zip, user_id); each zip's
    walkers then occupy a contiguous run [start, start + size).  A booking
    hashes its id into its zip's run, or into all positions when its zip has
    no walkers, and one equi-join on the position fetches the walker.
    """
    ranked = with_row_index(walkers.select("user_id", "zip"),
                            [F.col("zip").asc_nulls_last(), F.col("user_id").asc()], "g")
    pools = (ranked.where(F.col("zip").isNotNull()).groupBy("zip")
             .agg(F.min("g").alias("start"), F.count(F.lit(1)).alias("size")))
    total = walkers.count()
    h = F.xxhash64(F.col("booking_id"))
    in_area = F.col("size").isNotNull()
    target = (F.when(in_area, F.col("start") + F.pmod(h, F.col("size")))
              .when(F.lit(total) > 0, F.pmod(h, F.lit(total))))
    picked = (
        bookings.select("booking_id", "zip")
        .join(pools, "zip", "left")
        .select("booking_id", "zip", target.alias("g"), in_area.alias("same_area"))
    )
    return (picked.join(ranked.select("g", F.col("user_id").alias("assigned_walker_id")), "g", "left")
            .select("booking_id", "zip", "assigned_walker_id", "same_area"))
