"""Model feature tables shared by training and scoring.

Demand: one row per dense slot with 15 features.  Pricing: one row per
completed booking with 17 features.  Scoring builds the same columns from
request rows through the same functions, so training and scoring agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailwag import config, schemas
from tailwag.functions.calendar import cyclic_columns, time_flag_columns, weekday
from tailwag.functions.numeric import MEAN_COUNT_DECIMAL, exact_mean, to_double
from tailwag.operators.bookings import completed_bookings
from tailwag.operators.slots import surge_prior, with_zip_hour_demand


def demand_features(df: DataFrame, prior: DataFrame, default_prior: float | None = None) -> DataFrame:
    """Add the 15 demand features to rows with hour_of_day, day_of_week, month and year.

    ``prior`` has (hour_of_day, day_of_week, hist_avg_bookings) and at most
    24 x 7 rows, so it is broadcast.  Slots the prior lacks get ``default_prior``.
    """
    h, d, m = F.col("hour_of_day"), F.col("day_of_week"), F.col("month")
    out = df.withColumns(time_flag_columns(h, d)).withColumns(cyclic_columns(h, d, m))
    out = out.join(F.broadcast(prior), ["hour_of_day", "day_of_week"], "left")
    if default_prior is not None:
        out = out.withColumn("hist_avg_bookings", F.coalesce("hist_avg_bookings", F.lit(default_prior)))
    return out


def demand_feature_table(slots: DataFrame, prior: DataFrame) -> DataFrame:
    d = F.col("date")
    base = slots.select(
        "date", "booking_count", F.col("hour_of_day").cast("int"),
        weekday(d).alias("day_of_week"), F.month(d).alias("month"), F.year(d).alias("year"))
    feats = demand_features(base, prior)
    return feats.select("date", "booking_count", *config.DEMAND_FEATURES)


def service_dummies(service: Column) -> dict[str, Column]:
    """0/1 indicators for the kept service levels (drop_in is the dropped level)."""
    return {f"svc_{lvl}": F.coalesce((service == F.lit(lvl)).cast("int"), F.lit(0))
            for lvl in config.SERVICE_DUMMY_LEVELS}


def pricing_features(df: DataFrame, prior: DataFrame, default_prior: float | None = None) -> DataFrame:
    """Add the cyclic encodings, service indicators and surge prior to pricing rows.

    Rows need hour_of_day, day_of_week, month, is_peak_hour, is_weekend,
    zip_hour_demand, base_price and service_type.
    """
    h, d, m = F.col("hour_of_day"), F.col("day_of_week"), F.col("month")
    out = df.withColumns(cyclic_columns(h, d, m)).withColumns(service_dummies(F.col("service_type")))
    out = out.join(F.broadcast(prior), ["hour_of_day", "day_of_week"], "left")
    if default_prior is not None:
        out = out.withColumn("hist_avg_surge", F.coalesce("hist_avg_surge", F.lit(default_prior)))
    return out.withColumn("base_price", to_double(F.col("base_price")))


PRICING_INPUTS = ["service_type", "base_price", "hour_of_day", "day_of_week", "month", "is_peak_hour", "is_weekend"]


def pricing_groups(bookings: DataFrame, part: Column) -> DataFrame:
    """Completed bookings by ``part`` and all that their pricing features follow from: how many (n) and their surges' exact sum (total).

    Hours, weekdays, months, services and their prices, and a slot's demand
    take few values, so there are far fewer groups than bookings.
    """
    c = completed_bookings(bookings).select("scheduled_at", "zip", "surge_multiplier", *PRICING_INPUTS, part.alias("part"))
    return with_zip_hour_demand(c).groupBy("part", "zip_hour_demand", *PRICING_INPUTS).agg(
        F.count("*").alias("n"), F.sum("surge_multiplier").alias("total"))


def surge_prior_of_groups(groups: DataFrame) -> DataFrame:
    """The surge prior from ``pricing_groups``: exact mean surge per (hour, weekday)."""
    return groups.groupBy(*PRIOR_KEYS).agg(to_double(mean_of_groups()).alias("hist_avg_surge"))


def mean_of_groups() -> Column:
    """Exact mean surge over the bookings of ``pricing_groups``."""
    return F.try_divide(F.sum("total").cast("decimal(16,4)"), F.sum("n").cast(MEAN_COUNT_DECIMAL))


def pricing_feature_table(bookings: DataFrame, prior: DataFrame | None = None, default_prior: float | None = None) -> DataFrame:
    """One row per completed booking: label surge_multiplier and the 17 pricing features."""
    c = completed_bookings(bookings).select("booking_id", "scheduled_at", "surge_multiplier", "zip", *PRICING_INPUTS)
    prior = surge_prior(bookings) if prior is None else prior
    feats = pricing_features(with_zip_hour_demand(c), prior, default_prior)
    return feats.select(
        "booking_id", "scheduled_at", to_double(F.col("surge_multiplier")).alias("surge_multiplier"),
        *config.PRICING_FEATURES)


PRIOR_KEYS = ["hour_of_day", "day_of_week"]


def demand_prior_of(train: DataFrame) -> DataFrame:
    """The demand prior from training feature rows only: mean slot count per (hour, weekday)."""
    return train.groupBy(*PRIOR_KEYS).agg(F.avg(F.col("booking_count").cast("double")).alias("hist_avg_bookings"))


def surge_prior_of(train: DataFrame) -> DataFrame:
    """The surge prior from training feature rows only: exact mean surge per (hour, weekday).

    The feature table holds surge as a double converted from a 4-place
    decimal; casting back recovers that decimal, so the mean is exact.
    """
    surge = F.col("surge_multiplier").cast(schemas.SURGE)
    return train.groupBy(*PRIOR_KEYS).agg(to_double(exact_mean(surge)).alias("hist_avg_surge"))


def replace_prior(rows: DataFrame, prior: DataFrame, column: str, default: float | None) -> DataFrame:
    """Swap the prior ``column`` of feature rows for the lookup in ``prior`` (at most 24 x 7 rows).

    Keys the prior lacks get ``default``; the column order is kept.
    """
    cols = rows.columns
    out = rows.drop(column).join(F.broadcast(prior), PRIOR_KEYS, "left")
    return out.withColumn(column, F.coalesce(F.col(column), F.lit(default).cast("double"))).select(*cols)


def with_training_prior(train: DataFrame, test: DataFrame, label: str, column: str, prior_of):
    """Refit a prior on ``train`` alone and apply it to both sides.

    Keys never seen in training get the training mean of the label, so no
    test label reaches the features.  Returns (train, test, prior).
    """
    prior = prior_of(train)
    mean = train.agg(F.avg(F.col(label).cast("double"))).first()[0]
    return replace_prior(train, prior, column, mean), replace_prior(test, prior, column, mean), prior


def recent_demand_features(slots: DataFrame) -> DataFrame:
    """Describe each dense slot by the bookings of earlier dates only.

    same_weekday_avg: the same hour on the same weekday of the four weeks
    before; same_hour_avg: the same hour on the seven dates before;
    daily_avg: all bookings of a date, over the 28 dates before.  Means are
    over the dates that the grid holds, and null if it holds none.  The grid
    grows with the time span alone, so the windows stay small.
    """
    day = F.date_diff("date", F.lit("1970-01-01").cast("date"))
    before = lambda days, *keys: Window.partitionBy(*keys).orderBy(day).rangeBetween(-days, -1)
    daily = slots.groupBy("date").agg(F.sum("booking_count").alias("total")).select(
        "date", F.avg("total").over(before(28)).alias("daily_avg"))
    return slots.select(
        "date", "hour_of_day", "booking_count",
        F.avg("booking_count").over(before(28, "hour_of_day", weekday(F.col("date")))).alias("same_weekday_avg"),
        F.avg("booking_count").over(before(7, "hour_of_day")).alias("same_hour_avg"),
    ).join(daily, "date")
