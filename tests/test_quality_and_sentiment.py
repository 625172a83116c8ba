"""Consistency rules, the walk stream and the sentiment scores against answers worked out by hand.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from tailwag import schemas
from tailwag.models.sentiment import accuracy_and_f1
from tailwag.operators.consistency import check_tables
from tailwag.plans import streams

from tests.rows import booking, bookings_df, services_df, walkers_df


def ping(gps_id, booking_id, index, minute, lat=40.0):
    return (gps_id, booking_id, "W01", lat, 1.0, 3.0, 0.0, dt.datetime(2024, 12, 1, 8, minute), index)


def test_each_rule_finds_its_offenders(spark):
    good = booking("B1", "2024-03-02 08:00")
    wrong_price = booking("B2", "2024-03-02 08:00")[:12] + (Decimal("1.00"),) + good[13:]
    wrong_day = good[:0] + ("B3",) + good[1:15] + (0,) + good[16:]
    rows = [good, good, wrong_price, wrong_price, wrong_day, booking("B4", "2024-03-02 08:00", walker="W99", client="C99", pet="P99"),
            booking("B5", "2024-03-02 08:00", walker=None, service="grooming"), booking("B6", "2024-03-02 08:00", status="cancelled")]
    at = dt.datetime(2024, 3, 2)
    reviews = [(r, b, "C01", "W01", 5, "", None, at + dt.timedelta(hours=h)) for r, b, h in
               [("R1", "B1", 9), ("R2", "B1", 7), ("R3", "B6", 9), ("R4", "B77", 9), ("R4", "B77", 9), ("R5", None, 9)]]
    tables = {
        "bookings": bookings_df(spark, rows), "services": services_df(spark), "walkers": walkers_df(spark, [("W01", "A", "01234", 5.0, 1)]),
        "reviews": spark.createDataFrame(reviews, schemas.REVIEWS),
        "owners": spark.createDataFrame([("C01", "A", None, "client", None, None, None, at)], schemas.OWNERS),
        "pets": spark.createDataFrame([("P01", "C01", "A", None, 1, "low", 1.0), ("P02", "C98", "B", None, 1, "low", 1.0),
                                       ("P03", None, "C", None, 1, "low", 1.0)], schemas.PETS),
        "gps_traces": spark.createDataFrame([ping("G1", "B1", 0, 0), ping("G2", "B88", 0, 0), ping("G2", "B88", 0, 0)], schemas.GPS_TRACES)}
    checked, broken = check_tables(tables)
    assert {r.rule: r.checked for r in checked.collect()} == {
        "booking_client": 6, "booking_walker": 5, "booking_pet": 6, "booking_catalog": 6, "booking_price": 6, "booking_calendar": 6,
        "review_booking": 4, "review_visit": 3, "pet_owner": 2, "ping_booking": 2}
    assert sorted(map(tuple, broken.collect())) == [
        ("booking_calendar", "B3"), ("booking_catalog", "B5"), ("booking_client", "B4"), ("booking_pet", "B4"), ("booking_price", "B2"),
        ("booking_walker", "B4"), ("pet_owner", "P02"), ("ping_booking", "G2"), ("review_booking", "R4"), ("review_visit", "R2"),
        ("review_visit", "R3")]


def test_walk_positions_follow_late_and_repeated_pings(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    add = lambda rows: spark.createDataFrame(rows, schemas.GPS_TRACES).coalesce(1).write.mode("append").parquet(f"{folder}/gps_traces.parquet")
    add([ping("G1", "B1", 0, 0), ping("G3", "B1", 2, 4, 42.0), ping("G9", "B2", 0, 0, 999.0)])
    found = {r.booking_id: tuple(r)[1:] for r in streams.walk_progress_stream(spark, folder).collect()}
    assert found["B2"] == (1, dt.datetime(2024, 12, 1, 8), None, None)
    add([ping("G1", "B1", 0, 0), ping("G2", "B1", 1, 2, 41.0), ping("G0", "B1", 2, 4, 43.0), ping("G4", "B1", 3, 6, None)])
    found = {r.booking_id: tuple(r)[1:] for r in streams.walk_progress_stream(spark, folder).collect()}
    assert found["B1"] == (4, dt.datetime(2024, 12, 1, 8, 6), 43.0, 1.0) and len(found) == 2


def test_scores_of_predictions():
    outcomes = {("positive", "positive"): 6, ("negative", "positive"): 2, ("negative", "negative"): 2}
    accuracy, f1 = accuracy_and_f1(outcomes, ("negative", "neutral", "positive"))
    assert accuracy == 0.8 and f1 == pytest.approx((4 / 6 + 0 + 12 / 14) / 3)
    assert accuracy_and_f1({}, ("negative",)) == (None, None)
