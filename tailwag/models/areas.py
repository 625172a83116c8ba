"""Hourly bookings of each area: the area's own level times the week's profile, which all areas share.

Most areas see less than one booking an hour, too few to learn a week's
shape from each alone.  The shape is therefore learnt from all bookings
together (105 values), and an area adds only its mean.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwag import config
from tailwag.functions.calendar import weekday

FORECAST_DAYS = 7


def area_hours(completed: DataFrame) -> DataFrame:
    """zip, date and hour_of_day of each completed booking in operating hours whose area is known."""
    return completed.select("zip", F.to_date("scheduled_at").alias("date"), F.hour("scheduled_at").alias("hour_of_day")).where(
        F.col("zip").isNotNull() & F.col("hour_of_day").between(config.FIRST_HOUR, config.LAST_HOUR))


def fit_area_demand(hours: DataFrame, first_date: datetime.date) -> tuple[DataFrame, DataFrame]:
    """Learn from the rows of :func:`area_hours` before ``first_date``.

    Returns the areas (zip, level: mean bookings an hour, hours without any
    included) and the profile (day_of_week, hour_of_day, factor: bookings
    of such hours against the mean hour).  Hours that had no booking on a
    weekday have no factor.
    """
    past = hours.where(F.col("date") < F.lit(first_date))
    start, n = past.agg(F.min("date"), F.count("*")).first()
    days = (first_date - start).days if n else 1
    areas = past.groupBy("zip").agg((F.count("*") / (days * config.SLOTS_PER_DAY)).alias("level"))
    # Of each weekday, the span holds every seventh date.
    dates = F.ceil((days - F.pmod(F.col("day_of_week") - (start.weekday() if n else 0), F.lit(7))) / 7)
    profile = past.groupBy(weekday(F.col("date")).alias("day_of_week"), "hour_of_day").agg(F.count("*").alias("n")).select(
        "day_of_week", "hour_of_day", (F.col("n") / dates / (n / (days * config.SLOTS_PER_DAY) or 1)).alias("factor"))
    return areas, profile


def predict_area_demand(areas: DataFrame, profile: DataFrame, first_date: datetime.date) -> DataFrame:
    """zip, date, hour_of_day and predicted for a week of operating hours from ``first_date`` on.

    Hours that the profile lacks had no booking before, and 0 is predicted.
    """
    return (
        areas.withColumn("date", F.explode(F.sequence(F.lit(first_date), F.lit(first_date + datetime.timedelta(FORECAST_DAYS - 1)))))
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(config.FIRST_HOUR), F.lit(config.LAST_HOUR))))
        .withColumn("day_of_week", weekday(F.col("date"))).join(F.broadcast(profile), ["day_of_week", "hour_of_day"], "left")
        .select("zip", "date", "hour_of_day", (F.col("level") * F.coalesce("factor", F.lit(0.0))).alias("predicted"))
    )
