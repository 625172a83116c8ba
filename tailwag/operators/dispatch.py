"""Nearest free walkers for bookings without one, as proposals or as one plan."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailwag.functions.numeric import half_up
from tailwag.operators.traces import EARTH_RADIUS_KM, great_circle_km
from tailwag.session import checkpoint_dir

#: Rounds of the search: cells around the globe, and walkers considered at one position (None: all).
ROUNDS = ((8192, 32), (1024, 128), (128, 1024), (16, 8192), (1, None))


def _cells(cells: int, around: int = 0) -> Column:
    """The grid cells within ``around`` steps of a position; columns of cells meet at the date line."""
    down, across = F.floor((F.col("lat") + 90) * cells / 360), F.floor((F.col("lng") + 180) * cells / 360)
    steps = range(-around, around + 1)
    return F.array_distinct(F.array(*(F.struct((down + i).alias("down"), F.pmod(across + j, F.lit(cells)).alias("across"))
                                      for i in steps for j in steps)))


def _by_hour(df: DataFrame) -> DataFrame:
    """Each interval from ``starts`` to ``ends`` once for every clock hour that it touches."""
    hour = lambda at: F.date_trunc("hour", at)
    return df.withColumn("hour", F.explode(F.sequence(hour("starts"), hour(F.col("ends") - F.expr("interval 1 microsecond")), F.expr("interval 1 hour"))))


def nearest_free_walkers(bookings: DataFrame, walkers: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` nearest walkers (all, if fewer) who are free for each booking without a walker.

    A walker is free if none of their bookings, cancelled ones aside, shares
    time with it.  Distances are rounded to metres; ties go to the smaller
    user_id.  Returns booking_id, position, user_id and distance_km.

    Every booking first looks at the walkers in its own and the adjoining
    cells of a fine grid.  It is settled once its k-th free walker is nearer
    than anything outside these cells can be; the few others go on to wider
    cells.  Where many walkers share a position, the first by user_id are
    looked at, and more only if too few of these are free.  Walkers and their
    bookings meet by the hour, so a walker with very many bookings is spread
    over many groups.
    """
    checkpoint_dir(bookings.sparkSession)
    taken = bookings.where("status != 'cancelled' and duration_min > 0").select(
        "booking_id", "walker_id", "lat", "lng", F.col("scheduled_at").alias("starts"),
        (F.col("scheduled_at") + F.make_dt_interval(mins=F.col("duration_min"))).alias("ends"))
    visits = _by_hour(taken.where("walker_id is not null").select(F.col("walker_id").alias("user_id"), "starts", "ends")).select(
        "user_id", "hour", F.col("starts").alias("from"), F.col("ends").alias("to"))
    left = taken.where("walker_id is null and lat is not null and lng is not null").drop("walker_id").checkpoint()
    here = Window.partitionBy("lat", "lng")
    pool = walkers.where("lat is not null and lng is not null").select(
        "user_id", "lat", "lng", F.row_number().over(here.orderBy("user_id")).alias("nth"), F.count("*").over(here).alias("sharing")).checkpoint()

    settled = []
    for cells, first in ROUNDS:
        near = pool if first is None else pool.where(F.col("nth") <= first)
        near = near.select("user_id", F.explode(_cells(cells)).alias("cell"), F.struct("lat", "lng").alias("place"),
                           (F.col("sharing") > (first or math.inf)).alias("more"))
        pairs = (
            left.withColumn("cell", F.explode(_cells(cells, 1))).join(near, "cell")
            .select("booking_id", "starts", "ends", "user_id", "place", "more",
                    half_up(great_circle_km(F.col("lat"), F.col("lng"), F.col("place.lat"), F.col("place.lng")), 3).alias("distance_km"))
        )
        busy = (
            _by_hour(pairs.select("booking_id", "user_id", "starts", "ends")).join(visits, ["user_id", "hour"])
            .where("starts < to and from < ends").select("booking_id", "user_id").distinct().withColumn("busy", F.lit(True))
        )
        looked = pairs.join(busy, ["booking_id", "user_id"], "left").withColumn("free", F.col("busy").isNull()).checkpoint()
        order = Window.partitionBy("booking_id").orderBy("distance_km", "user_id")
        best = looked.where("free").withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
        # Positions of which too few walkers were looked at, and the distance from which on they matter.
        doubtful = (
            looked.where("more").groupBy("booking_id", "place", "distance_km").agg(F.count_if("free").alias("found"))
            .where(F.col("found") < k).groupBy("booking_id").agg(F.min("distance_km").alias("doubtful_km"))
        )
        # Outside the cells, nothing is nearer than the meridian one cell away.
        reach = F.asin(F.cos(F.radians("lat")) * math.sin(2 * math.pi / cells)) * EARTH_RADIUS_KM - 0.001
        last = best.groupBy("booking_id").agg(F.count("*").alias("found"), F.max("distance_km").alias("last_km"))
        enough = (F.col("found") == k) & (F.col("last_km") < reach) & (F.col("last_km") < F.coalesce("doubtful_km", F.lit(math.inf)))
        state = left.join(last, "booking_id", "left").join(doubtful, "booking_id", "left").withColumn(
            "done", F.lit(True) if cells == 1 else F.coalesce(enough, F.lit(False))).checkpoint()
        settled.append(best.join(state.where("done").select("booking_id"), "booking_id", "left_semi")
                       .select("booking_id", F.col("position").cast("int"), "user_id", "distance_km"))
        left = state.where("not done").select(*left.columns)
        if left.isEmpty():
            break
    found = settled[0]
    for more in settled[1:]:
        found = found.union(more)
    return found


def _without_busy(pairs: DataFrame, given: DataFrame) -> DataFrame:
    """``pairs`` without walkers who, by ``given``, have a visit at the booking's time."""
    visits = _by_hour(given.select("user_id", "starts", "ends")).select("user_id", "hour", F.col("starts").alias("from"), F.col("ends").alias("to"))
    busy = (_by_hour(pairs.select("booking_id", "user_id", "starts", "ends")).join(visits, ["user_id", "hour"])
            .where("starts < to and from < ends").select("booking_id", "user_id").distinct())
    return pairs.join(busy, ["booking_id", "user_id"], "left_anti")


def plan_walkers(bookings: DataFrame, walkers: DataFrame, choices: int = 8) -> DataFrame:
    """Give each booking without a walker the nearest one who is free for it in the finished plan.

    Returns booking_id, scheduled_at, user_id and distance_km of every open
    booking with a position; the last two are null if nobody is free.  No
    walker gets two bookings that share time.  Where several bookings want
    the same walker, the nearest has priority, then the smallest booking_id.

    Each booking asks the nearest of its ``choices`` nearest free walkers.  A
    walker takes the best of the bookings that ask for the same clock hour,
    and what is taken stays so: a walker only ever gets busier, hence nobody
    nearer is free in the end.  The rest ask again, and those whose choices
    are all taken look for new ones, until each has a walker or none is free.
    """
    checkpoint_dir(bookings.sparkSession)
    length = F.make_dt_interval(mins=F.greatest("duration_min", F.lit(0)))
    wanted = bookings.where("status != 'cancelled' and walker_id is null and lat is not null and lng is not null").select(
        "booking_id", F.col("scheduled_at").alias("starts"), (F.col("scheduled_at") + length).alias("ends")).checkpoint()
    current, rounds = bookings, []
    while True:
        near = nearest_free_walkers(current, walkers, choices).join(wanted, "booking_id").checkpoint()
        asked_all = near.where(F.col("position") == choices).select("booking_id")
        left, taken = near, []
        while not left.isEmpty():
            # Among walkers at the same distance, bookings ask different ones.
            first = left.groupBy("booking_id").agg(F.min(F.struct("distance_km", F.xxhash64("booking_id", "user_id"), "user_id", "starts", "ends")).alias("of"))
            asking = _by_hour(first.select("booking_id", "of.*"))
            best = asking.groupBy("user_id", "hour").agg(F.min(F.struct("distance_km", "booking_id")).alias("best"))
            given = (asking.join(best, ["user_id", "hour"]).groupBy("booking_id", "user_id", "distance_km", "starts", "ends")
                     .agg(F.every(F.col("best.booking_id") == F.col("booking_id")).alias("won")).where("won").drop("won").checkpoint())
            taken.append(given)
            left = _without_busy(left.join(given, "booking_id", "left_anti"), given).checkpoint()
        if not taken:
            break
        given = reduce(DataFrame.union, taken).checkpoint()
        rounds.append(given)
        again = asked_all.join(given, "booking_id", "left_anti").checkpoint()
        if again.isEmpty():
            break
        # Later searches see the walkers' new visits, and only the bookings that still look for one.
        new = given.select("booking_id", F.col("user_id").alias("_given"))
        current = (current.join(new, "booking_id", "left").withColumn("walker_id", F.coalesce("walker_id", "_given")).drop("_given")
                   .join(again.withColumn("_again", F.lit(True)), "booking_id", "left").where("walker_id is not null or _again").drop("_again"))
    found = reduce(DataFrame.union, rounds).select("booking_id", "user_id", "distance_km") if rounds else near.select("booking_id", "user_id", "distance_km")
    return wanted.join(found, "booking_id", "left").select("booking_id", F.col("starts").alias("scheduled_at"), "user_id", "distance_km")
