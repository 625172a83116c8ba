"""Checks of the exported tables against each other and against their own derived columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwag.functions.calendar import time_flag_columns, weekday
from tailwag.functions.numeric import half_up
from tailwag.operators.bookings import distinct_by_key
from tailwag.schemas import KEYS


def _calendar_agrees() -> Column:
    at = F.col("scheduled_at")
    flags = time_flag_columns(F.hour(at), weekday(at))
    expected = {"hour_of_day": F.hour(at), "day_of_week": weekday(at), "month": F.month(at),
                "is_peak_hour": flags["is_peak_hour"], "is_weekend": flags["is_weekend"]}
    return reduce(Column.__and__, (F.col(name).eqNullSafe(value) for name, value in expected.items()))


def _count(rows: DataFrame, key: str, applies: dict[str, Column]) -> DataFrame:
    """(rule, checked): the distinct rows to which each rule applies."""
    slim = distinct_by_key(rows.select(key, *(c.alias(rule) for rule, c in applies.items())), key)
    return slim.agg(*(F.count_if(rule).alias(rule) for rule in applies)).unpivot([], list(applies), "rule", "checked")


def _unknown(rows: DataFrame, column: str, known: DataFrame, known_column: str) -> DataFrame:
    """The rows whose id isn't in ``known``.  Ids are compared once each, so a busy one is no more work than others."""
    ids = rows.where(F.col(column).isNotNull()).select(column).distinct()
    missing = ids.join(known.select(F.col(known_column).alias(column)), column, "left_anti")
    return rows.join(missing, column, "left_semi")


def check_tables(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(rule, checked) for each of ten rules, and (rule, row_key) of every row that breaks one.

    Takes the raw tables by name.  Copies of a row count once; they are
    identical, so rows are checked first and only the offending ones and the
    narrow columns of the counts go through de-duplication.  Null ids aren't
    checked.
    """
    bookings, reviews, pings, pets = (tables[n] for n in ("bookings", "reviews", "gps_traces", "pets"))
    has = lambda *names: reduce(Column.__and__, (F.col(n).isNotNull() for n in names))

    catalog = tables["services"].select("service_type", F.col("base_price").alias("_price"), F.col("duration_min").alias("_minutes"))
    in_catalog = F.col("base_price").eqNullSafe(F.col("_price")) & F.col("duration_min").eqNullSafe(F.col("_minutes"))
    charged = half_up(F.col("base_price") * F.col("surge_multiplier"), 2)

    visits = distinct_by_key(bookings.select("booking_id", "status", "scheduled_at"), "booking_id").where("booking_id is not null")
    visited = reviews.select("review_id", "booking_id", "posted_at").join(visits.withColumn("_known", F.lit(True)), "booking_id", "left")
    known = F.coalesce("_known", F.lit(False))
    too_early = F.coalesce(F.col("posted_at") < F.col("scheduled_at"), F.lit(False))

    broken = {
        "booking_client": _unknown(bookings, "client_id", tables["owners"], "user_id"),
        "booking_walker": _unknown(bookings, "walker_id", tables["walkers"], "user_id"),
        "booking_pet": _unknown(bookings, "pet_id", pets, "pet_id"),
        "booking_catalog": bookings.where(has("service_type")).join(F.broadcast(catalog), "service_type", "left").where(~in_catalog),
        "booking_price": bookings.where(has("base_price", "surge_multiplier") & ~F.col("final_price").eqNullSafe(charged)),
        "booking_calendar": bookings.where(has("scheduled_at") & ~_calendar_agrees()),
        "review_booking": visited.where(has("booking_id") & ~known),
        "review_visit": visited.where(known & (~F.col("status").eqNullSafe("completed") | too_early)),
        "pet_owner": _unknown(pets, "owner_id", tables["owners"], "user_id"),
        "ping_booking": _unknown(pings, "booking_id", bookings, "booking_id"),
    }
    source = {"booking": "bookings", "review": "reviews", "pet": "pets", "ping": "gps_traces"}
    rows = [df.select(F.lit(rule).alias("rule"), F.col(KEYS[source[rule.split("_")[0]]]).alias("row_key")).distinct()
            for rule, df in broken.items()]

    checked = [
        _count(bookings, "booking_id", {
            "booking_client": has("client_id"), "booking_walker": has("walker_id"), "booking_pet": has("pet_id"),
            "booking_catalog": has("service_type"), "booking_price": has("base_price", "surge_multiplier"),
            "booking_calendar": has("scheduled_at")}),
        _count(visited, "review_id", {"review_booking": has("booking_id"), "review_visit": known}),
        _count(pets, "pet_id", {"pet_owner": has("owner_id")}),
        _count(pings, "gps_id", {"ping_booking": has("booking_id")}),
    ]
    return reduce(DataFrame.union, checked), reduce(DataFrame.union, rows)
