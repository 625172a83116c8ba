"""Chronological splits and expanding time-ordered folds.

Row positions come from distributed range partitioning
(``with_row_index``); dense slots need none, since a slot's position is
``days since the first date x 15 + hour - 6``.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwag import config
from tailwag.operators.positions import with_row_index


def demand_date_split(slots: DataFrame, frac: float = config.TRAIN_FRACTION) -> DataFrame:
    """Slots before the cut date train, on or after it test.

    The cut is the distinct date at 0-based index floor(frac x n).
    """
    dates = slots.select("date").distinct()
    indexed = with_row_index(dates, [F.col("date").asc()], "_i")
    n = indexed.count()
    cut_index = math.floor(frac * n)
    cut = indexed.where(F.col("_i") == cut_index).select("date").first()
    cut_date = cut[0] if cut else None
    cut_col = F.lit(cut_date).cast("date")
    split = F.when(cut_col.isNull() | (F.col("date") < cut_col), "train").otherwise("test")
    return slots.withColumn("split", split).withColumn("cut_date", cut_col)


def slot_row_index(slots: DataFrame) -> DataFrame:
    """Position of each dense slot in (date, hour) order, by arithmetic on the dense grid."""
    first = slots.agg(F.min("date")).first()[0]
    return slots.withColumn(
        "row_index",
        (F.datediff(F.col("date"), F.lit(first)) * config.SLOTS_PER_DAY
         + F.col("hour_of_day") - config.FIRST_HOUR).cast("bigint"))


def booking_row_index(rows: DataFrame) -> DataFrame:
    """0-based position by (scheduled_at, booking_id)."""
    return with_row_index(rows, [F.col("scheduled_at").asc(), F.col("booking_id").asc()], "row_index")


def rows_by_date(rows: DataFrame) -> list[tuple]:
    """(date, rows) in the order of dates: as long as the time span, whatever the number of bookings."""
    return sorted(map(tuple, rows.groupBy(F.to_date("scheduled_at")).count().collect()))


def keys_at(rows: Callable[[Column], DataFrame], by_date: list[tuple], wanted: set[int]) -> dict[int, tuple]:
    """(scheduled_at as text, booking_id) of the bookings at the ``wanted`` positions of ``booking_row_index``.

    ``rows`` gives the bookings that fit a filter: only the dates that hold the
    positions are read and put in order.
    """
    found, before = {}, 0
    for date, n in by_date:
        here = [i - before for i in wanted if before <= i < before + n]
        if here:
            placed = booking_row_index(rows(F.to_date("scheduled_at") == F.lit(date))).where(F.col("row_index").isin(here))
            found |= {before + i: (at, key) for i, at, key in placed.select("row_index", F.col("scheduled_at").cast("string"), "booking_id").collect()}
        before += n
    return found


def comes_before(key: tuple | None) -> Column:
    """Whether a booking comes before ``key`` in the order of ``booking_row_index``; all do if it is None."""
    if key is None:
        return F.lit(True)
    at = F.lit(key[0]).cast("timestamp_ntz")
    return (F.col("scheduled_at") < at) | ((F.col("scheduled_at") == at) & (F.col("booking_id") < F.lit(key[1])))


def row_split(indexed: DataFrame, n: int, frac: float = config.TRAIN_FRACTION) -> DataFrame:
    """First floor(frac x n) positions train, the rest test."""
    cut = math.floor(frac * n)
    return indexed.withColumn("split", F.when(F.col("row_index") < cut, "train").otherwise("test"))


def fold_of(row_index, n: int, k: int = config.CV_FOLDS):
    """The expanding fold whose test block holds ``row_index``; null if none.

    With t = n div (k + 1), fold i tests [n - (k - i) t, n - (k - i - 1) t).
    """
    t = n // (k + 1)
    start = n - k * t
    if t == 0:
        return F.lit(None).cast("int")
    i = F.floor((row_index - F.lit(start)) / F.lit(t))
    return F.when((row_index >= start) & (i < k), i.cast("int"))


def fold_bounds(n: int, k: int = config.CV_FOLDS) -> list[tuple[int, int, int]]:
    """(fold, test_start, test_end) for the k expanding folds."""
    t = n // (k + 1)
    return [(i, n - (k - i) * t, n - (k - i - 1) * t) for i in range(k)]
