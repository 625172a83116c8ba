"""Calendar parts, time flags and cyclic encodings of a booking time.

Weekday numbering is Monday = 0 (``weekday``), not Spark's ``dayofweek``
where Sunday is 1.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwag import config


def weekday(ts: Column) -> Column:
    return F.weekday(ts)


def year_month(ts: Column) -> Column:
    """Month key ``yyyy-MM``."""
    return F.date_format(ts, "yyyy-MM")


def is_in(c: Column, values) -> Column:
    """0/1 membership flag; 0 for a null value."""
    return F.coalesce(c.isin(list(values)).cast("int"), F.lit(0))


def cyclic(c: Column, period: int) -> tuple[Column, Column]:
    """sin and cos of ``2 pi x / period``."""
    angle = F.lit(2.0 * math.pi) * c.cast("double") / F.lit(float(period))
    return F.sin(angle) + F.lit(0.0), F.cos(angle) + F.lit(0.0)


def with_calendar(df: DataFrame, ts: str = "scheduled_at") -> DataFrame:
    """Add date, hour_of_day, day_of_week (Monday 0), month and year from ``ts``."""
    t = F.col(ts)
    return df.withColumns({
        "date": F.to_date(t),
        "hour_of_day": F.hour(t),
        "day_of_week": weekday(t),
        "month": F.month(t),
        "year": F.year(t),
    })


def time_flag_columns(hour: Column, dow: Column) -> dict[str, Column]:
    return {
        "is_weekend": is_in(dow, config.WEEKEND_DAYS),
        "is_peak_hour": is_in(hour, config.PEAK_HOURS),
        "is_morning": is_in(hour, config.MORNING_HOURS),
        "is_evening": is_in(hour, config.EVENING_HOURS),
    }


def cyclic_columns(hour: Column, dow: Column, month: Column) -> dict[str, Column]:
    hs, hc = cyclic(hour, 24)
    ds, dc = cyclic(dow, 7)
    ms, mc = cyclic(month, 12)
    return {"hour_sin": hs, "hour_cos": hc, "dow_sin": ds, "dow_cos": dc,
            "month_sin": ms, "month_cos": mc}


def with_time_features(df: DataFrame) -> DataFrame:
    """Add the 0/1 time flags and cyclic encodings from hour_of_day, day_of_week and month."""
    h, d, m = F.col("hour_of_day"), F.col("day_of_week"), F.col("month")
    return df.withColumns(time_flag_columns(h, d)).withColumns(cyclic_columns(h, d, m))


def is_peak(hour: Column) -> Column:
    """Boolean peak-hour flag; false for a null hour."""
    return F.coalesce(hour.isin(list(config.PEAK_HOURS)), F.lit(False))
