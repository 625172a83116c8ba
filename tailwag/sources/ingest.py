"""Curating the raw exports: declared schema, domain checks, one row per key.

Rows that fail a domain check are not dropped silently: they are written to
a rejects table with the name of the failing field.  Rows sharing a key are
identical copies, so removing repeats is a hash aggregate on the key and
the result does not depend on row order, partitioning or the number of
copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwag import config
from tailwag.operators.bookings import distinct_by_key
from tailwag.schemas import KEYS


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first failing check (a null check value passes), or null."""
    reason = None
    for name, ok in checks:
        bad = ~F.coalesce(ok, F.lit(True))
        reason = F.when(bad, F.lit(name)) if reason is None else reason.when(bad, F.lit(name))
    return reason


def booking_checks() -> list[tuple[str, Column]]:
    return [
        ("status", F.coalesce(F.col("status").isin(list(config.BOOKING_STATUSES)), F.lit(False))),
        ("service_type", F.coalesce(F.col("service_type").isin(list(config.SERVICE_TYPES)), F.lit(False))),
    ]


def review_checks() -> list[tuple[str, Column]]:
    r, s = F.col("rating"), F.col("sentiment_label")
    return [
        ("rating", r.isNull() | r.between(1, 5)),
        ("sentiment_label", s.isNull() | s.isin(list(config.SENTIMENTS))),
    ]


def ping_checks() -> list[tuple[str, Column]]:
    """Sensor error codes and impossible positions; NaN, which Spark orders above all numbers, fails too."""
    speed = F.col("speed_mph")
    return [
        ("lat", F.col("lat").between(-90, 90)),
        ("lng", F.col("lng").between(-180, 180)),
        ("speed_mph", (speed >= 0) & ~F.isnan(speed)),
        ("heading_deg", (F.col("heading_deg") >= 0) & (F.col("heading_deg") < 360)),
        ("ping_index", F.col("ping_index") >= 0),
    ]


def curate(raw: DataFrame, key: str, checks: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(valid distinct rows, rejected distinct rows with ``reject_reason``).

    Copies of a key are identical, so each row is checked before the
    de-duplication aggregate: the rejects (expected to be few) never go
    through the big shuffle.
    """
    tagged = raw.withColumn("reject_reason", first_failure(checks))
    valid = distinct_by_key(tagged.where(F.col("reject_reason").isNull()).drop("reject_reason"), key)
    rejects = distinct_by_key(tagged.where(F.col("reject_reason").isNotNull()), key)
    return valid, rejects


def curate_bookings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return curate(raw, KEYS["bookings"], booking_checks())


def curate_reviews(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return curate(raw, KEYS["reviews"], review_checks())


def curate_gps_traces(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return curate(raw, KEYS["gps_traces"], ping_checks())


def curate_profile(raw: DataFrame, name: str) -> DataFrame:
    return distinct_by_key(raw, KEYS[name])
