"""Location traces of visits: completeness against the expected pings, and the route walked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def walk_trace_audit(walks: DataFrame, pings: DataFrame) -> DataFrame:
    """Per trackable walk: pings that arrived, pings missing and the longest run of missing ones.

    A complete trace has the numbers 0 to ``expected_pings`` - 1.  Only the
    distinct numbers of each booking are gathered, so repeated rows and pings
    sent again add nothing.
    """
    numbers = pings.where("ping_index >= 0").groupBy("booking_id").agg(F.collect_set("ping_index").alias("_sent"))
    expected = F.col("expected_pings")
    arrived = F.array_sort(F.filter(F.coalesce("_sent", F.array().cast("array<int>")), lambda i: i < expected))
    # The numbers on either side of each gap: -1 stands before the first ping, expected_pings after the last.
    gaps = F.zip_with(F.concat("_arrived", F.array(expected)), F.concat(F.array(F.lit(-1)), "_arrived"),
                      lambda after, before: after - before - 1)
    counted = walks.join(numbers, "booking_id", "left").withColumn("_arrived", arrived).withColumn("pings", F.size("_arrived"))
    return counted.select(
        "booking_id", "walker_id", "scheduled_at", "expected_pings", "pings",
        (expected - F.col("pings")).alias("missing_pings"),
        F.array_max(gaps).alias("longest_gap"),
        (F.try_divide(F.col("pings"), expected) * 100).alias("coverage_pct"),
        F.when(F.col("pings") == 0, "none").when(F.col("pings") == expected, "complete").otherwise("partial").alias("trace_status"),
    )


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance on a sphere by the haversine formula."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def walk_route_summary(pings: DataFrame) -> DataFrame:
    """Per traced visit: points, distance, minutes from the first to the last point and mean speed.

    Pings without a position or with an impossible one are left out; of
    pings with the same number, the one with the smallest gps_id counts.
    One shuffle by booking serves every step.
    """
    in_order = Window.partitionBy("booking_id").orderBy("ping_index", "gps_id")
    before = lambda c: F.lag(c).over(in_order)
    points = (
        pings.where(F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180))
        .select("booking_id", "ping_index", "gps_id", "lat", "lng", "speed_mph", "recorded_at")
        .withColumn("_again", F.col("ping_index").eqNullSafe(before("ping_index"))).where("not _again")
        .withColumn("_km", great_circle_km(before("lat"), before("lng"), F.col("lat"), F.col("lng")))
    )
    speed = F.when((F.col("speed_mph") >= 0) & ~F.isnan("speed_mph"), F.col("speed_mph"))
    took = F.max_by("recorded_at", "ping_index") - F.min_by("recorded_at", "ping_index")  # zone-less: no clock change counts
    return points.groupBy("booking_id").agg(
        F.count("*").alias("points"), F.coalesce(F.sum("_km"), F.lit(0.0)).alias("distance_km"),
        (took.cast("interval second").cast("decimal(18,6)").cast("double") / 60).alias("minutes"),
        F.avg(speed).alias("avg_speed_mph"))
